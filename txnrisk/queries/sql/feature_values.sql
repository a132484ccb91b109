UNPIVOT $filled_features
ON COLUMNS(* EXCLUDE (transaction_id, user_id, timestamp, is_fraud))
INTO NAME feature VALUE value
