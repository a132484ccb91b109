SELECT transaction_id AS id, (SELECT max(model_id) FROM model_trees) AS model_id, position, value
FROM $feature_values JOIN $feature_positions USING (feature)
