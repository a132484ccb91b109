SELECT DISTINCT
    run_id,
    score AS threshold,
    (sum(is_fraud) OVER from_top)::BIGINT AS true_positives,
    (sum(1 - is_fraud) OVER from_top)::BIGINT AS false_positives,
    true_positives / nullif(sum(is_fraud) OVER run, 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - is_fraud) OVER run, 0) AS false_positive_rate
FROM $usable_scores
WINDOW run AS (PARTITION BY run_id), from_top AS (run ORDER BY score DESC)
