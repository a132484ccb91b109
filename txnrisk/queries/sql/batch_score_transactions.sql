WITH inputs AS MATERIALIZED $newest_model_inputs
SELECT id AS transaction_id, model_id, probability, prediction FROM $predictions
