WITH seen AS (
    SELECT *
    FROM (SELECT DISTINCT ingestion_ts::DATE AS snapshot_date FROM transactions_raw)
    JOIN transactions_raw ON ingestion_ts::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, transaction_id ORDER BY ingestion_ts DESC) = 1
)
SELECT
    snapshot_date,
    merchant_id,
    count(*) AS merchant_txn_count,
    avg(amount) AS merchant_avg_amount,
    avg(is_fraud) AS merchant_fraud_rate
FROM seen
WHERE merchant_id IS NOT NULL AND transaction_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
    AND amount > 0 AND amount < 10000
GROUP BY ALL
