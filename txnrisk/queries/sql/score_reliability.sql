SELECT
    run_id,
    len([k FOR k IN range(1, 10) IF k / 10 <= score])::INT AS band,
    count(*) AS row_count,
    avg(score) AS mean_score,
    avg(is_fraud) AS fraud_rate,
    avg((score - is_fraud) ^ 2) AS brier
FROM $usable_scores
GROUP BY ALL
