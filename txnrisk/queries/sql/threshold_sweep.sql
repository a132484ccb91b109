WITH swept AS (
    SELECT
        run_id,
        threshold_pct::INT AS threshold_pct,
        count(*) FILTER (is_fraud = 0 AND score <= threshold_pct / 100) AS true_negatives,
        count(*) FILTER (is_fraud = 0 AND score > threshold_pct / 100) AS false_positives,
        count(*) FILTER (is_fraud = 1 AND score <= threshold_pct / 100) AS false_negatives,
        count(*) FILTER (is_fraud = 1 AND score > threshold_pct / 100) AS true_positives,
        coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
        coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
        coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1
    FROM (SELECT *, unnest(range(100)) AS threshold_pct FROM $usable_scores)
    GROUP BY run_id, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM swept
