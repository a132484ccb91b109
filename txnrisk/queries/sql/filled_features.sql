SELECT
    transaction_id, user_id, timestamp, is_fraud,
    coalesce(COLUMNS(* EXCLUDE (transaction_id, user_id, merchant_id, timestamp, is_fraud)), 0)::DOUBLE
FROM $gold_features
