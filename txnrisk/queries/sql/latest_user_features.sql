SELECT
    user_id,
    last(transaction_id ORDER BY timestamp, transaction_id) AS last_transaction_id,
    max(timestamp) AS last_timestamp,
    count(*) FILTER (age <= 3600) AS txn_count_1h,
    count(*) FILTER (age <= 86400) AS txn_count_24h,
    count(*) FILTER (age <= 604800) AS txn_count_7d,
    coalesce(sum(amount) FILTER (age <= 3600), 0) AS amount_sum_1h,
    coalesce(sum(amount) FILTER (age <= 86400), 0) AS amount_sum_24h
FROM (SELECT *, max(floor(epoch(timestamp))) OVER () - floor(epoch(timestamp)) AS age FROM $silver_clean)
GROUP BY user_id
