SELECT
    user_id,
    count(*) AS user_txn_count,
    avg(amount) AS user_avg_amount,
    CASE WHEN count(DISTINCT amount) > 1 THEN stddev_samp(amount) WHEN count(*) > 1 THEN 0 END AS user_std_amount,
    max(amount) AS user_max_amount,
    count(DISTINCT merchant_id) AS user_unique_merchants,
    avg(is_foreign) AS user_foreign_txn_rate,
    avg(is_night) AS user_night_txn_rate,
    sum(is_fraud)::BIGINT AS user_prior_fraud_count
FROM $silver_clean
GROUP BY user_id
