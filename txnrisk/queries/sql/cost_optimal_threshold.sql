WITH priced AS MATERIALIZED (
    SELECT run_id, score, s.is_fraud, amount FROM $usable_scores s JOIN $silver_clean USING (transaction_id)
), candidates AS (
    SELECT run_id, score AS threshold FROM priced UNION SELECT run_id, NULL FROM priced
)
SELECT
    run_id,
    count(*) AS row_count,
    threshold,
    count(*) FILTER (score >= threshold) AS flagged_rows,
    count(*) FILTER (score >= threshold AND is_fraud = 1) AS caught_frauds,
    fsum(if(score >= threshold, 0, is_fraud * amount)) AS missed_amount,
    missed_amount + 5 * flagged_rows AS total_cost,
    fsum(if(score > 0.5, 5, is_fraud * amount)) AS default_cost
FROM candidates JOIN priced USING (run_id)
GROUP BY run_id, threshold
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(total_cost, 2), flagged_rows) = 1
