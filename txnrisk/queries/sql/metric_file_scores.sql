WITH documents AS (
    SELECT object_key, written_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM metric_files
), numbers AS (
    SELECT object_key, written_at, [
        CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(doc ->> path AS DOUBLE))
            THEN try_cast(doc ->> path AS DOUBLE) END
        FOR path IN ['/roc_auc', '/f1', '/precision', '/recall']
    ] AS scores, [
        CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> path AS BIGINT) END
        FOR path IN ['/true_negatives', '/false_positives', '/false_negatives', '/true_positives']
    ] AS counts
    FROM documents
)
SELECT
    object_key, written_at, scores[1] AS roc_auc, scores[2] AS f1, scores[3] AS precision, scores[4] AS recall,
    counts[1] AS true_negatives, counts[2] AS false_positives, counts[3] AS false_negatives, counts[4] AS true_positives
FROM numbers
