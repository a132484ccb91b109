SELECT
    location_country,
    (location_country <> 'US')::INT AS derived_is_foreign,
    count(*) AS row_count,
    count(*) FILTER (is_foreign IS NULL) AS missing_flags,
    count(*) FILTER (is_foreign <> (location_country <> 'US')::INT) AS mismatches
FROM $silver_clean
GROUP BY location_country
