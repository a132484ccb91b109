SELECT transaction_id, user_id, amount, user_avg_amount, user_std_amount, amount_vs_avg_ratio, amount_zscore, is_fraud
FROM $gold_features
WHERE abs(amount_zscore) > 3 + 1e-10
