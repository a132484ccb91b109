WITH variables AS (
    SELECT * FROM $feature_positions UNION ALL SELECT 25, 'is_fraud'
), observed AS (
    SELECT *
    FROM (
        UNPIVOT (SELECT * EXCLUDE (user_id, timestamp) FROM $filled_features WHERE is_fraud IN (0, 1))
        ON COLUMNS(* EXCLUDE (transaction_id)) INTO NAME feature VALUE value
    ) JOIN variables USING (feature)
), pairs AS (
    SELECT
        a.feature AS variable_a,
        b.feature AS variable_b,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM observed a JOIN observed b ON a.transaction_id = b.transaction_id AND a.position < b.position
    GROUP BY a.feature, b.feature
)
SELECT a.feature AS variable_a, b.feature AS variable_b, if(abs(r) < 1e-9, 0, r) AS correlation
FROM variables a
JOIN variables b ON a.position < b.position
LEFT JOIN pairs ON pairs.variable_a = a.feature AND pairs.variable_b = b.feature
