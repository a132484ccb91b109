WITH scored AS (
    SELECT feature AS group_key, round(value, 6) AS score, is_fraud FROM $feature_values WHERE is_fraud IN (0, 1)
)
SELECT group_key AS feature, fraud_rows, legit_rows, auc FROM $auc_by_group
