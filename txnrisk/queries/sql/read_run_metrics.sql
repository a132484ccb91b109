SELECT run_id, m.* EXCLUDE (object_key, written_at) REPLACE (coalesce(roc_auc, 0) AS roc_auc)
FROM training_runs
LEFT JOIN $metric_file_scores m ON object_key = format(
    'create_factory/{0}/{1}_{0}_{2}/artifacts/metrics.json', model_name, tenant, strftime(started_at, '%Y%m%d%H%M%S')
)
