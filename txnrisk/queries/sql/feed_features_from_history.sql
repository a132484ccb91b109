WITH history AS $silver_clean, arrivals AS (
    WITH transactions_raw AS (SELECT *, now() AS ingestion_ts FROM $bronze_ingest)
    SELECT * FROM $silver_clean ANTI JOIN history USING (transaction_id)
), payments AS (
    SELECT * FROM history UNION ALL BY NAME SELECT * FROM arrivals
)
SELECT * EXCLUDE (is_fraud) FROM $payment_features SEMI JOIN arrivals USING (transaction_id)
