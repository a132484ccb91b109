-- The ROC AUC of each `group_key` of `scored`, which the enclosing statement defines, from the frauds' mean rank.
SELECT
    group_key,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud = 0) AS legit_rows,
    (sum(mid_rank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2) / nullif(fraud_rows * legit_rows, 0) AS auc
FROM (
    SELECT
        group_key,
        is_fraud,
        rank() OVER (PARTITION BY group_key ORDER BY score)
            + (count(*) OVER (PARTITION BY group_key, score) - 1) / 2 AS mid_rank
    FROM scored
)
GROUP BY group_key
