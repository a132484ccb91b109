SELECT * EXCLUDE (file_name, status), file_name AS ingestion_source
FROM $bronze_ingest_json_files
WHERE status = 'ok'
