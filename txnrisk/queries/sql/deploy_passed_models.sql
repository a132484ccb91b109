SELECT
    tenant, model_name, run_id, started_at, model_auc,
    model_name || '-' || strftime(started_at, '%Y%m%d') AS served_model,
    count(*) OVER endpoint AS deployments
FROM $quality_gate JOIN training_runs USING (run_id, tenant, model_name)
WHERE decision = 'deploy_model'
WINDOW endpoint AS (PARTITION BY tenant, model_name)
QUALIFY row_number() OVER (endpoint ORDER BY started_at DESC, run_id DESC) = 1
