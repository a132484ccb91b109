WITH clean AS (SELECT count(*), count(*) FILTER (is_fraud = 1) FROM $silver_clean)
SELECT 'bronze' AS layer, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count, 14 AS column_count
FROM transactions_raw
UNION ALL SELECT 'silver', *, 19 FROM clean
UNION ALL SELECT 'gold', *, 31 FROM clean
