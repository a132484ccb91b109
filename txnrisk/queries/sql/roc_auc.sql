WITH scored AS (SELECT run_id AS group_key, score, is_fraud FROM $usable_scores)
SELECT group_key AS run_id, fraud_rows, legit_rows, auc AS roc_auc FROM $auc_by_group
