WITH usable AS $usable_scores, duels AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY tenant, model_name ORDER BY started_at, run_id) AS previous_run_id
    FROM training_runs SEMI JOIN usable USING (run_id)
    QUALIFY previous_run_id IS NOT NULL
), shared AS (
    SELECT duels.run_id, n.is_fraud, n.score AS newer, o.score AS older
    FROM duels
    JOIN usable n ON n.run_id = duels.run_id
    JOIN usable o ON o.run_id = previous_run_id AND o.transaction_id = n.transaction_id
), scored AS (
    SELECT 'newer ' || run_id AS group_key, newer AS score, is_fraud FROM shared
    UNION ALL
    SELECT 'older ' || run_id, older, is_fraud FROM shared
), areas AS $auc_by_group
SELECT
    run_id,
    previous_run_id,
    count(is_fraud) AS shared_rows,
    any_value(n.auc) AS roc_auc,
    any_value(o.auc) AS previous_roc_auc,
    count(*) FILTER ((newer > 0.5) <> (older > 0.5)) AS disagreements,
    count(*) FILTER (is_fraud = 1 AND newer > 0.5 AND older <= 0.5) AS newly_caught,
    count(*) FILTER (is_fraud = 1 AND newer <= 0.5 AND older > 0.5) AS newly_missed
FROM duels
LEFT JOIN shared USING (run_id)
LEFT JOIN areas n ON n.group_key = 'newer ' || run_id
LEFT JOIN areas o ON o.group_key = 'older ' || run_id
GROUP BY run_id, previous_run_id
