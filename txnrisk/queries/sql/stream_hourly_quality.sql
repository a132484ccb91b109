SELECT
    date_trunc('hour', timestamp) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud IS NULL) AS unlabelled_rows,
    count(*) FILTER (is_valid IS NOT TRUE) AS invalid_rows,
    avg(amount) FILTER (is_valid) AS avg_amount
FROM (
    SELECT *, transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0 AND amount < 10000 AS is_valid
    FROM transactions_raw
)
WHERE timestamp IS NOT NULL
GROUP BY ALL
