SELECT
    transaction_id,
    merchant_id,
    count(merchant_id) OVER earlier AS merchant_txn_count,
    avg(amount) FILTER (merchant_id IS NOT NULL) OVER earlier AS merchant_avg_amount,
    coalesce(avg(is_fraud) FILTER (merchant_id IS NOT NULL) OVER earlier, 0) AS merchant_fraud_rate
FROM $silver_clean
WINDOW earlier AS (
    PARTITION BY merchant_id ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
