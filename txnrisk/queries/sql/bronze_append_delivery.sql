SELECT
    ingestion_source,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS transaction_ids,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    min(timestamp) AS earliest_txn,
    max(timestamp) AS latest_txn
FROM $history_with_delivery
GROUP BY ingestion_source
