WITH inputs AS MATERIALIZED $served_features
SELECT
    request_id,
    r.model_id,
    CASE
        WHEN r.model_id IS NULL OR r.model_id NOT IN (SELECT model_id FROM model_trees) THEN 'unknown_model'
        WHEN probability IS NULL THEN 'bad_payload'
        ELSE 'ok'
    END AS status,
    probability,
    prediction
FROM (SELECT DISTINCT request_id, model_id FROM endpoint_requests) r
LEFT JOIN $predictions ON id = request_id
