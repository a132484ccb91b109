SELECT
    unnest(range(25)) AS position,
    unnest([
        'amount', 'is_foreign', 'is_night', 'is_weekend', 'is_high_value', 'hour_of_day', 'day_of_week',
        'merchant_category_enc', 'amount_vs_avg_ratio', 'amount_zscore', 'txn_count_1h', 'txn_count_24h',
        'txn_count_7d', 'amount_sum_1h', 'amount_sum_24h', 'user_txn_count', 'user_avg_amount', 'user_std_amount',
        'user_unique_merchants', 'user_foreign_txn_rate', 'user_night_txn_rate', 'user_prior_fraud_count',
        'merchant_txn_count', 'merchant_avg_amount', 'merchant_fraud_rate'
    ]) AS feature
