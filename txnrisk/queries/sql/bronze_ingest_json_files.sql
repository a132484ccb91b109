WITH documents AS (
    SELECT line_id, file_name, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line::JSON END AS doc
    FROM feed_lines
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '/amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
        WHEN list_bool_or([
            json_type(doc, path) <> 'NULL'
                AND (json_type(doc, path) NOT LIKE '%BIGINT' OR try_cast(doc ->> path AS INT) IS NULL)
            FOR path IN ['/is_foreign', '/is_fraud']
        ]) THEN 'wrong_type'
        WHEN list_bool_or([
            json_type(doc, path) NOT IN ('NULL', 'VARCHAR')
            FOR path IN ['/transaction_id', '/user_id', '/merchant_id', '/currency', '/timestamp',
                '/merchant_category', '/location_country', '/device_type', '/ip_address']
        ]) THEN 'wrong_type'
        ELSE 'ok'
    END AS status
    FROM documents
), accepted AS (
    SELECT line_id, file_name, status, CASE WHEN status = 'ok' THEN doc END AS doc FROM judged
)
SELECT
    line_id, file_name, status,
    doc ->> 'transaction_id' AS transaction_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'merchant_id' AS merchant_id,
    (doc ->> 'amount')::DOUBLE AS amount,
    doc ->> 'currency' AS currency,
    CASE WHEN regexp_full_match(doc ->> 'timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS timestamp,
    doc ->> 'merchant_category' AS merchant_category,
    doc ->> 'location_country' AS location_country,
    (doc ->> 'is_foreign')::INT AS is_foreign,
    doc ->> 'device_type' AS device_type,
    doc ->> 'ip_address' AS ip_address,
    (doc ->> 'is_fraud')::INT AS is_fraud
FROM accepted
