WITH training AS (
    SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
    FROM $feature_values
    WHERE is_fraud IN (0, 1)
    GROUP BY feature
), served AS (
    SELECT position, count(*) AS n, avg(value) AS mean FROM $served_features GROUP BY position
)
SELECT
    feature,
    coalesce(training.n, 0) AS train_rows,
    coalesce(served.n, 0) AS served_rows,
    if(abs(training.mean) < 1e-9, 0, training.mean) AS train_mean,
    if(std < 1e-9, 0, std) AS train_std,
    if(abs(served.mean) < 1e-9, 0, served.mean) AS served_mean,
    (served_mean - train_mean) / nullif(train_std, 0) AS shift
FROM $feature_positions LEFT JOIN training USING (feature) LEFT JOIN served USING (position)
