WITH RECURSIVE passes AS (
    SELECT user_id, 0 AS removals, count(*) AS all_rows, list(amount) AS kept FROM $silver_clean GROUP BY user_id
    UNION ALL
    SELECT user_id, removals + 1, all_rows, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-10] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE removals < 10 AND list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT
    user_id,
    len(kept) AS kept_rows,
    all_rows - len(kept) AS removed_rows,
    removals AS rounds,
    list_avg(kept) AS base_avg_amount,
    if(list_min(kept) < list_max(kept), list_stddev_samp(kept), 0) AS base_std_amount
FROM passes
QUALIFY removals = max(removals) OVER (PARTITION BY user_id)
