SELECT
    run_id, tenant, model_name,
    object_key IS NOT NULL AS file_found,
    coalesce(roc_auc, 0) AS model_auc,
    if(model_auc >= 0.9, 'deploy_model', 'model_quality_failed') AS decision
FROM training_runs
LEFT JOIN $metric_file_scores ON object_key = format(
    'create_factory/{0}/{1}_{0}_{2}/artifacts/metrics.json', model_name, tenant, strftime(started_at, '%Y%m%d%H%M%S')
)
