SELECT * FROM main.transactions_raw
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '9999-01-01' AS ingestion_ts FROM $bronze_ingest
