WITH means AS (
    SELECT is_fraud, count(*) AS count, avg(COLUMNS('^amount|^txn_count|^is_foreign|^is_night|^merchant_fraud'))
    FROM $gold_features
    GROUP BY is_fraud
)
SELECT
    is_fraud,
    count,
    round(amount, 2) AS avg_amount,
    round(amount_vs_avg_ratio, 2) AS avg_amount_ratio,
    round(txn_count_1h, 2) AS avg_txn_1h,
    round(txn_count_24h, 2) AS avg_txn_24h,
    round(is_foreign, 2) AS foreign_rate,
    round(is_night, 2) AS night_rate,
    round(merchant_fraud_rate, 4) AS merchant_fraud_rate
FROM means
