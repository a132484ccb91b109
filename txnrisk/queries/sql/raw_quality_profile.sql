SELECT
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    ((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0)) / 100 AS fraud_pct,
    round(avg(amount) FILTER (isfinite(amount)), 2) AS avg_amount,
    min(timestamp) AS earliest_txn,
    max(timestamp) AS latest_txn
FROM transactions_raw
