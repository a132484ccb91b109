SELECT
    transaction_id,
    count(*) AS deliveries,
    count(DISTINCT (user_id, merchant_id, amount, currency, timestamp, merchant_category, location_country,
        is_foreign, device_type, ip_address, is_fraud)) AS versions,
    min(ingestion_ts) AS first_loaded,
    max(ingestion_ts) AS last_loaded,
    count(DISTINCT is_fraud) = 2 AS label_conflict,
    bool_or(is_valid) AND NOT arg_max(is_valid, ingestion_ts) AS hides_valid_row
FROM (
    SELECT *, (user_id IS NOT NULL AND timestamp IS NOT NULL AND amount > 0 AND amount < 10000) IS TRUE AS is_valid
    FROM transactions_raw
)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions > 1
