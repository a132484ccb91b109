WITH latest AS (
    SELECT r.*, roc_auc, f1, precision, recall
    FROM training_runs r
    LEFT JOIN $metric_file_scores ON starts_with(object_key, 'create_experiment/')
        AND contains(object_key, '/run_id_' || run_id || '/') AND ends_with(object_key, '/metrics.json')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, object_key DESC) = 1
)
SELECT
    *,
    CASE WHEN roc_auc IS NOT NULL
        THEN rank() OVER (PARTITION BY tenant, model_name ORDER BY roc_auc DESC NULLS LAST) END::INT AS auc_rank
FROM latest
