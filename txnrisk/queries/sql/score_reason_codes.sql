WITH inputs AS MATERIALIZED (
    SELECT * FROM $newest_model_inputs
    WHERE id IN (SELECT transaction_id FROM $batch_score_transactions WHERE prediction = 1)
), credits AS (
    SELECT id, position, feature, fsum(credit) AS contribution
    FROM $tree_walks JOIN $feature_positions ON position = credited
    GROUP BY ALL
    HAVING contribution > 1e-9
)
SELECT
    id AS transaction_id,
    row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, position)::INT AS reason_rank,
    feature,
    contribution
FROM credits
QUALIFY reason_rank <= 3
