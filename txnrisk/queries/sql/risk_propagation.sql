WITH RECURSIVE paid AS MATERIALIZED (
    SELECT * FROM $silver_clean WHERE merchant_id IS NOT NULL
), sides AS MATERIALIZED (
    SELECT 'user' AS entity_type, user_id AS entity_id, merchant_id AS other_id, is_fraud FROM paid
    UNION ALL
    SELECT 'merchant', merchant_id, user_id, is_fraud FROM paid
), spread AS (
    SELECT 0 AS step, entity_type, entity_id, coalesce(avg(is_fraud), 0) AS own_rate, own_rate AS risk
    FROM sides
    GROUP BY entity_type, entity_id
    UNION ALL
    SELECT step + 1, s.entity_type, s.entity_id, coalesce(avg(is_fraud), 0) AS rate, (rate + avg(risk)) / 2
    FROM sides s JOIN spread ON spread.entity_id = other_id AND spread.entity_type <> s.entity_type
    WHERE step < 10
    GROUP BY step, s.entity_type, s.entity_id
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 10
