-- Parquet statistics ignore NaN, so DuckDB may skip the range test; isfinite keeps NaN out regardless.
SELECT DISTINCT * FROM holdout_scores WHERE is_fraud IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
