SELECT DISTINCT * FROM transactions_raw
WHERE transaction_id IS NOT NULL
QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY transaction_id)
