WITH observed AS (
    SELECT feature, value, date_trunc('month', timestamp)::DATE AS month_start
    FROM $feature_values
    WHERE feature IN ('amount', 'is_foreign', 'is_night', 'is_weekend', 'is_high_value', 'hour_of_day', 'day_of_week',
        'merchant_category_enc', 'txn_count_1h', 'txn_count_24h', 'txn_count_7d')
), baseline AS (
    SELECT feature, month_start AS first_month, list(value ORDER BY value) AS sorted
    FROM observed
    WHERE month_start = (SELECT min(month_start) FROM observed)
    GROUP BY ALL
), cuts AS (
    SELECT feature, first_month, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM baseline
), placed AS (
    SELECT
        feature, month_start, first_month,
        len(edges) + 1 AS bins,
        len([edge FOR edge IN edges IF edge < value]) AS own_bin,
        unnest(range(len(edges) + 1)) AS bin
    FROM observed JOIN cuts USING (feature)
), shares AS (
    SELECT
        feature, month_start, first_month, bins, bin,
        count(*) AS row_count,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 0.5 * bins) AS share
    FROM placed
    GROUP BY feature, month_start, first_month, bins, bin
)
SELECT
    p.feature, p.month_start, p.row_count,
    p.bins::INT AS bins,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q ON q.feature = p.feature AND q.bin = p.bin AND q.month_start = p.first_month
WHERE p.month_start > p.first_month
GROUP BY ALL
