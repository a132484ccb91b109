SELECT is_fraud, is_night, is_weekend, count(*) AS count, round(avg(amount) + 1e-10, 2) AS avg_amount
FROM $silver_clean
GROUP BY ALL
