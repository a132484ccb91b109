WITH scored AS MATERIALIZED (
    SELECT model_id, date_trunc('week', timestamp)::DATE AS group_key, probability AS score, prediction, is_fraud
    FROM $batch_score_transactions JOIN $silver_clean USING (transaction_id)
    WHERE is_fraud IN (0, 1)
)
SELECT
    model_id,
    group_key AS week_start,
    round(any_value(auc) + 1e-12, 4) AS roc_auc,
    round(coalesce(2 * sum(prediction * is_fraud) / nullif(sum(prediction + is_fraud), 0), 0) + 1e-12, 4) AS f1,
    round(coalesce(avg(is_fraud) FILTER (prediction = 1), 0) + 1e-12, 4) AS precision,
    round(coalesce(avg(prediction) FILTER (is_fraud = 1), 0) + 1e-12, 4) AS recall,
    count(*) FILTER (is_fraud = 0 AND prediction = 0) AS true_negatives,
    count(*) FILTER (is_fraud = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (is_fraud = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (is_fraud = 1 AND prediction = 1) AS true_positives
FROM scored JOIN $auc_by_group USING (group_key)
GROUP BY model_id, group_key
