WITH judged AS (
    SELECT run_id, is_fraud, (score > 0.5)::INT AS predicted FROM $usable_scores
), classes AS (
    SELECT
        run_id,
        if(class = 1, 'fraud', 'legit') AS report_row,
        coalesce(avg((is_fraud = class)::INT) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INT) FILTER (is_fraud = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (is_fraud = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged)
    GROUP BY run_id, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, avg((predicted = is_fraud)::INT), count(*) FROM judged GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', wavg(precision, support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY run_id
