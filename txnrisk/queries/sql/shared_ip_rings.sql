WITH RECURSIVE clean AS MATERIALIZED $silver_clean, uses AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT ip_address, user_id FROM clean WHERE ip_address <> '')
    QUALIFY count(*) OVER (PARTITION BY ip_address) BETWEEN 2 AND 10
), reaches AS (
    SELECT user_id, user_id AS other FROM uses
    UNION
    SELECT reaches.user_id, b.user_id
    FROM reaches JOIN uses a ON a.user_id = other JOIN uses b USING (ip_address)
), members AS (
    SELECT user_id, min(other) AS ring_id FROM reaches GROUP BY user_id
), rings AS (
    SELECT
        ring_id,
        count(DISTINCT user_id) AS ring_users,
        count(*) AS ring_txn_count,
        count(*) FILTER (is_fraud = 1) AS ring_fraud_count
    FROM members JOIN clean USING (user_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
