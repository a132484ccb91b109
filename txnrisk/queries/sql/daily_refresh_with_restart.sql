WITH transactions_raw AS (SELECT *, now() AS ingestion_ts FROM $bronze_ingest),
bronze AS (SELECT count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count FROM transactions_raw),
clean AS (SELECT count(*), count(*) FILTER (is_fraud = 1) FROM $silver_clean)
SELECT 'bronze' AS layer, *, 14 AS column_count, 1 AS attempt FROM bronze
UNION ALL SELECT 'silver', *, 19, 1 FROM clean
UNION ALL SELECT 'gold', *, 31, 2 FROM clean
UNION ALL SELECT 'export', *, 31, 2 FROM clean
