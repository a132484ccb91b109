SELECT is_fraud, count(*) AS count FROM transactions_raw GROUP BY is_fraud
