WITH frauds AS (
    SELECT user_id, timestamp, transaction_id, amount, prediction,
           coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER in_order) > 86400000000, true) AS starts
    FROM $silver_clean JOIN $batch_score_transactions USING (transaction_id)
    WHERE is_fraud = 1
    WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS episode FROM frauds
), watched AS (
    SELECT *, max(prediction) OVER (PARTITION BY user_id, episode ORDER BY timestamp, transaction_id) = 0 AS missed
    FROM numbered
)
SELECT
    user_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS fraud_count,
    fsum(amount) AS fraud_amount,
    min(timestamp) FILTER (prediction = 1) AS detected_at,
    count(*) FILTER (missed) AS missed_frauds,
    fsum(if(missed, amount, 0)) AS lost_amount
FROM watched
GROUP BY user_id, episode
