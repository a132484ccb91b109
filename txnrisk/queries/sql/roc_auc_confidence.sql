WITH usable AS $usable_scores, pairs AS (
    SELECT run_id, f.transaction_id AS fraud, l.transaction_id AS legit, (sign(f.score - l.score) + 1) / 2 AS win
    FROM usable f JOIN usable l USING (run_id)
    WHERE f.is_fraud = 1 AND l.is_fraud = 0
), frauds AS (
    SELECT run_id, var_samp(place) / count(*) AS variance
    FROM (SELECT run_id, avg(win) AS place FROM pairs GROUP BY run_id, fraud)
    GROUP BY run_id
), legits AS (
    SELECT run_id, var_samp(place) / count(*) AS variance
    FROM (SELECT run_id, avg(win) AS place FROM pairs GROUP BY run_id, legit)
    GROUP BY run_id
), errors AS (
    SELECT areas.*, sqrt(frauds.variance + legits.variance) AS standard_error, 1.95996398454 * standard_error AS reach
    FROM $roc_auc areas LEFT JOIN frauds USING (run_id) LEFT JOIN legits USING (run_id)
)
SELECT
    * EXCLUDE (reach),
    if(roc_auc - reach < 0, 0, roc_auc - reach) AS auc_low,
    if(roc_auc + reach > 1, 1, roc_auc + reach) AS auc_high,
    CASE WHEN auc_low >= 0.89995 THEN 'pass' WHEN auc_high >= 0.89995 THEN 'unsure' ELSE 'fail' END AS gate
FROM errors
