SELECT
    merchant_id,
    count(*) AS merchant_txn_count,
    avg(amount) AS merchant_avg_amount,
    avg(is_fraud) AS merchant_fraud_rate
FROM $silver_clean
GROUP BY merchant_id
