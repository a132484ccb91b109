WITH sizes AS (
    SELECT
        count(is_fraud) AS n,
        count(*) FILTER (is_fraud = 1) AS frauds,
        (n + 4) // 5 AS test_rows,
        floor(test_rows * frauds / n + 0.5) AS test_frauds
    FROM $silver_clean
)
SELECT
    n - test_rows AS train_rows,
    test_rows,
    25 AS n_features,
    round((frauds - test_frauds) / nullif(train_rows, 0), 4) AS fraud_rate_train,
    0.2::DOUBLE AS test_size
FROM sizes
