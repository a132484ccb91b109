SELECT
    transaction_id, user_id, amount, timestamp, ingestion_ts, ingestion_source,
    CASE
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN rank() OVER newest_first > 1 THEN 'superseded'
        WHEN row_number() OVER newest_first > 1 THEN 'repeat'
        WHEN user_id IS NULL OR timestamp IS NULL OR amount IS NULL OR isnan(amount) THEN 'incomplete'
        WHEN amount <= 0 OR amount >= 10000 THEN 'amount_out_of_range'
    END AS reason
FROM transactions_raw
WINDOW newest_first AS (PARTITION BY transaction_id ORDER BY ingestion_ts DESC)
QUALIFY reason IS NOT NULL
