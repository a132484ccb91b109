SELECT
    s.run_id,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud = 0) AS legit_rows,
    avg(true_positives / (true_positives + false_positives)) FILTER (is_fraud = 1) AS average_precision,
    max(true_positive_rate * (coalesce(false_positive_rate, 0) <= 0.01)::INT) AS recall_at_1pct_fpr
FROM $usable_scores s JOIN $roc_curve c ON c.run_id = s.run_id AND c.threshold = s.score
GROUP BY s.run_id
