WITH scored AS (
    SELECT s.*, merchant_category, amount, to_json([run_id, merchant_category]) AS group_key
    FROM $usable_scores s JOIN $silver_clean USING (transaction_id)
)
SELECT
    run_id,
    merchant_category,
    count(*) FILTER (is_fraud = 0 AND score <= 0.5) AS true_negatives,
    count(*) FILTER (is_fraud = 0 AND score > 0.5) AS false_positives,
    count(*) FILTER (is_fraud = 1 AND score <= 0.5) AS false_negatives,
    count(*) FILTER (is_fraud = 1 AND score > 0.5) AS true_positives,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND score > 0.5), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND score <= 0.5), 0) AS missed_amount,
    coalesce(sum(amount) FILTER (is_fraud = 0 AND score > 0.5), 0) AS blocked_legit_amount,
    any_value(auc) AS roc_auc
FROM scored JOIN $auc_by_group USING (group_key)
GROUP BY ALL
