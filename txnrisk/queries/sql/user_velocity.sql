SELECT
    transaction_id, user_id, timestamp,
    count(*) OVER last_hour AS txn_count_1h,
    count(*) OVER last_day AS txn_count_24h,
    count(*) OVER last_week AS txn_count_7d,
    sum(amount) OVER last_hour AS amount_sum_1h,
    sum(amount) OVER last_day AS amount_sum_24h
FROM $silver_clean
WINDOW
    by_second AS (PARTITION BY user_id ORDER BY floor(epoch(timestamp))),
    last_hour AS (by_second RANGE 3600 PRECEDING),
    last_day AS (by_second RANGE 86400 PRECEDING),
    last_week AS (by_second RANGE 604800 PRECEDING)
