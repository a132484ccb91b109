-- The features of `payments`, which the enclosing statement defines, with the profiles of the clean history.
SELECT
    transaction_id, user_id, merchant_id, timestamp,
    amount, is_foreign, is_night, is_weekend, is_high_value, hour_of_day, day_of_week,
    coalesce(list_position(['gas_station', 'pharmacy', 'restaurant', 'online_retail', 'entertainment', 'travel',
        'atm_withdrawal', 'electronics', 'luxury_goods'], merchant_category), 0) AS merchant_category_enc,
    coalesce(amount / u.user_avg_amount, 1) AS amount_vs_avg_ratio,
    coalesce((amount - u.user_avg_amount) / nullif(u.user_std_amount, 0), 0) AS amount_zscore,
    count(*) OVER last_hour AS txn_count_1h,
    count(*) OVER last_day AS txn_count_24h,
    count(*) OVER last_week AS txn_count_7d,
    sum(amount) OVER last_hour AS amount_sum_1h,
    sum(amount) OVER last_day AS amount_sum_24h,
    u.user_txn_count,
    u.user_avg_amount,
    coalesce(u.user_std_amount, 0) AS user_std_amount,
    u.user_unique_merchants,
    coalesce(u.user_foreign_txn_rate, 0) AS user_foreign_txn_rate,
    coalesce(u.user_night_txn_rate, 0) AS user_night_txn_rate,
    coalesce(u.user_prior_fraud_count, 0) AS user_prior_fraud_count,
    m.merchant_txn_count,
    m.merchant_avg_amount,
    coalesce(m.merchant_fraud_rate, 0) AS merchant_fraud_rate,
    is_fraud
FROM payments
LEFT JOIN $user_profile u USING (user_id)
LEFT JOIN $merchant_profile m USING (merchant_id)
WINDOW
    by_second AS (PARTITION BY user_id ORDER BY floor(epoch(timestamp))),
    last_hour AS (by_second RANGE 3600 PRECEDING),
    last_day AS (by_second RANGE 86400 PRECEDING),
    last_week AS (by_second RANGE 604800 PRECEDING)
