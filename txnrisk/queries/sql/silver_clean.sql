SELECT
    * EXCLUDE (ingestion_source) REPLACE (upper(currency) AS currency),
    hour(timestamp)::INT AS hour_of_day,
    (dayofweek(timestamp) + 1)::INT AS day_of_week,
    (isodow(timestamp) >= 6)::INT AS is_weekend,
    (hour(timestamp) NOT BETWEEN 6 AND 22)::INT AS is_night,
    (amount > 500)::INT AS is_high_value
FROM $dedup_transactions
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND amount > 0 AND amount < 10000
