SELECT
    date_trunc('hour', received_at) AS window_start,
    model_id,
    count(*) AS requests,
    count(*) FILTER (status <> 'ok') AS rejected,
    count(*) FILTER (prediction = 1) AS flagged,
    avg(probability) AS mean_probability
FROM $score_endpoint_requests JOIN (SELECT DISTINCT request_id, received_at FROM endpoint_requests) USING (request_id)
GROUP BY ALL
