SELECT
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    31 AS column_count,
    coalesce(sum(amount), 0) AS amount_sum,
    coalesce(sum(txn_count_7d), 0)::BIGINT AS txn_count_7d_sum
FROM $gold_features
