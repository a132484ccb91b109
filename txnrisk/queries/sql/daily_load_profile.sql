SELECT
    ingestion_ts::DATE AS load_date,
    ingestion_source,
    count(*) AS row_count,
    count(*) - count(*) FILTER (transaction_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
        AND amount > 0 AND amount < 10000) AS invalid_rows,
    count(transaction_id) FILTER (ingestion_ts > first_loaded) AS redelivered_rows,
    count(*) FILTER (lag_seconds > 86400) AS late_rows,
    max(lag_seconds)::BIGINT AS max_lag_seconds
FROM (
    SELECT
        *,
        min(ingestion_ts) OVER (PARTITION BY transaction_id) AS first_loaded,
        floor(epoch(ingestion_ts)) - floor(epoch(timestamp)) AS lag_seconds
    FROM transactions_raw
)
GROUP BY ALL
