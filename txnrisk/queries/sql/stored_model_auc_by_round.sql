WITH inputs AS MATERIALIZED (
    SELECT transaction_id AS id, unnest((SELECT list(DISTINCT model_id) FROM model_trees)) AS model_id, position, value
    FROM $feature_values JOIN $feature_positions USING (feature)
    WHERE is_fraud IN (0, 1)
), stages AS (
    SELECT id, model_id, boost_round AS n_trees, sum(node_value) OVER (row_and_model ORDER BY boost_round) AS margin
    FROM $tree_walks
    WHERE is_leaf
    WINDOW row_and_model AS (PARTITION BY id, model_id)
    QUALIFY boost_round % 50 = 1 OR boost_round = max(boost_round) OVER row_and_model
), scored AS (
    SELECT model_id, n_trees, [model_id, n_trees] AS group_key, margin, round(margin, 9) AS score, is_fraud
    FROM stages JOIN $silver_clean ON transaction_id = id
)
SELECT
    model_id,
    n_trees,
    count(*) AS scored_rows,
    any_value(auc) AS roc_auc,
    avg(ln(1 + exp(if(is_fraud = 1, -margin, margin)))) AS log_loss
FROM scored JOIN $auc_by_group USING (group_key)
GROUP BY ALL
