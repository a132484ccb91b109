SELECT id, model_id, 1 / (1 + exp(-fsum(node_value))) AS probability, (probability > 0.5)::INT AS prediction
FROM $tree_walks
WHERE is_leaf
GROUP BY id, model_id
