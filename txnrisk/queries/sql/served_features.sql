WITH fields AS (
    SELECT request_id, model_id, unnest(parts) AS field, unnest(range(len(parts))) AS position
    FROM (SELECT DISTINCT request_id, model_id, string_split(payload, ',') AS parts FROM endpoint_requests)
    WHERE len(parts) = 25
), numbers AS (
    SELECT request_id AS id, model_id, position, CASE
        WHEN field IN ('', 'NaN') THEN 0
        WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN try_cast(field AS DOUBLE)
    END AS value
    FROM fields
)
SELECT * FROM numbers QUALIFY count(*) FILTER (isfinite(value)) OVER (PARTITION BY id) = 25
