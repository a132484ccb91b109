WITH profiled AS (
    SELECT
        transaction_id, user_id, amount,
        count(*) OVER earlier AS user_txn_count,
        avg(amount) OVER earlier AS user_avg_amount,
        if(min(amount) OVER earlier < max(amount) OVER earlier, stddev_samp(amount) OVER earlier, 0) AS user_std_amount,
        count(DISTINCT merchant_id) OVER earlier AS user_unique_merchants,
        coalesce(avg(is_foreign) OVER earlier, 0) AS user_foreign_txn_rate,
        coalesce(avg(is_night) OVER earlier, 0) AS user_night_txn_rate,
        coalesce(sum(is_fraud) OVER earlier, 0)::BIGINT AS user_prior_fraud_count
    FROM $silver_clean
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    * EXCLUDE (amount),
    coalesce(amount / user_avg_amount, 1) AS amount_vs_avg_ratio,
    coalesce((amount - user_avg_amount) / nullif(user_std_amount, 0), 0) AS amount_zscore
FROM profiled
