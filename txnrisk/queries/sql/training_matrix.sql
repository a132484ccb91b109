SELECT * EXCLUDE (user_id, timestamp, is_fraud), is_fraud, if(is_fraud = 1, 10, 1)::DOUBLE AS weight
FROM $filled_features
WHERE is_fraud IN (0, 1)
