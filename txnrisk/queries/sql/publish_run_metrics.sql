-- The added 1e-12 makes exact halves round up.
SELECT
    run_id, tenant, model_name,
    year(started_at)::INT AS run_year,
    round(roc_auc + 1e-12, 4) AS roc_auc,
    f1, precision, recall, true_negatives, false_positives, false_negatives, true_positives
FROM training_runs JOIN $binary_metrics USING (run_id) JOIN $roc_auc USING (run_id)
