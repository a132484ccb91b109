WITH new_rows AS MATERIALIZED $feed_features_from_history, inputs AS MATERIALIZED (
    SELECT transaction_id AS id, (SELECT max(model_id) FROM model_trees) AS model_id, position, value
    FROM (
        SELECT transaction_id, coalesce(COLUMNS(* EXCLUDE (transaction_id, user_id, merchant_id, timestamp)), 0)::DOUBLE
        FROM new_rows
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (transaction_id))))
    JOIN $feature_positions USING (feature)
)
SELECT transaction_id, user_id, txn_count_1h, txn_count_24h, model_id, probability, prediction
FROM new_rows JOIN $predictions ON id = transaction_id
