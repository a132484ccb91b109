WITH delays AS (
    SELECT
        date_trunc('month', c.timestamp)::DATE AS month_start,
        greatest(floor(epoch(min(r.ingestion_ts))) - floor(epoch(c.timestamp)), 0)::BIGINT // 86400 AS delay_days
    FROM $silver_clean c JOIN transactions_raw r USING (transaction_id, is_fraud)
    WHERE is_fraud = 1
    GROUP BY transaction_id, c.timestamp
)
SELECT
    month_start,
    delay_days,
    count(*) AS fraud_count,
    sum(count(*)) OVER (cohort ORDER BY delay_days) / sum(count(*)) OVER cohort AS known_share
FROM delays
GROUP BY month_start, delay_days
WINDOW cohort AS (PARTITION BY month_start)
