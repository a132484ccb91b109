WITH described AS (
    SELECT
        is_fraud,
        feature,
        count(*) AS row_count,
        count(*) - count(value) AS null_count,
        min(value) AS min_value,
        max(value) AS max_value,
        avg(value) AS mean_value,
        stddev_samp(value) AS std_value
    FROM (
        SELECT is_fraud, COLUMNS(* EXCLUDE (transaction_id, user_id, merchant_id, timestamp, is_fraud))::DOUBLE
        FROM $gold_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(mean_value) < 1e-9, 0, mean_value) AS mean_value,
    if(std_value < 1e-9, 0, std_value) AS std_value
)
FROM described
