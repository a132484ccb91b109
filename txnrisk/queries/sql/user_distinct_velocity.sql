SELECT
    transaction_id,
    user_id,
    count(DISTINCT merchant_id) OVER last_day AS merchants_24h,
    count(DISTINCT location_country) OVER last_day AS countries_24h,
    count(DISTINCT ip_address) OVER last_day AS addresses_24h
FROM $silver_clean
WINDOW last_day AS (PARTITION BY user_id ORDER BY floor(epoch(timestamp)) RANGE 86400 PRECEDING)
