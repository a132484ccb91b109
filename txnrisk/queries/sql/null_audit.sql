WITH layers AS (
    SELECT 'bronze' AS layer, count(*) - count(COLUMNS('^(transaction_id|user_id|amount|timestamp|is_fraud)'))
    FROM transactions_raw
    UNION ALL
    SELECT 'silver', count(*) - count(COLUMNS('^(transaction_id|user_id|amount|timestamp|is_fraud)'))
    FROM $silver_clean
)
SELECT *, null_count = 0 AS passed
FROM (UNPIVOT layers ON COLUMNS(* EXCLUDE (layer)) INTO NAME column_name VALUE null_count)
