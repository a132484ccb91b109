"""Per-user outlier detection on transaction amounts, and spending baselines that exclude outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_all
from txnrisk.functions.numeric import stable_stddev
from txnrisk.operators.features import amount_ratio, amount_zscore
from txnrisk.operators.profiles import attach_user_profile, user_profile
from txnrisk.operators.skew import find_hot_keys
from txnrisk.schema import LABEL

Z_SCORE_THRESHOLD = 3.0

# Prevents floating-point error from flagging an amount that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-10


def amount_outliers(
    silver_df: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return transactions more than `threshold` standard deviations from their user's mean amount."""
    profile_cols = ("user_avg_amount", "user_std_amount")
    enriched_df = attach_user_profile(silver_df, user_profile(silver_df, *profile_cols))
    return (
        amount_zscore(amount_ratio(enriched_df))
        .filter(F.abs("amount_zscore") > threshold + _FLOAT_TOLERANCE)
        .select(
            "transaction_id",
            "user_id",
            "amount",
            *profile_cols,
            "amount_vs_avg_ratio",
            "amount_zscore",
            LABEL,
        )
    )


def robust_user_baseline(
    silver_df: DataFrame, threshold: float = Z_SCORE_THRESHOLD, max_passes: int = 10
) -> DataFrame:
    """Compute each user's mean and standard deviation after iterative sigma clipping at `threshold`.

    A large fraudulent amount inflates the standard deviation used to detect it; clipping until convergence
    gives a baseline that is robust to it. `rounds` counts the passes that removed at least one amount.
    """
    return find_hot_keys(silver_df, "user_id").route(
        silver_df.selectExpr("user_id", "amount AS kept", "0 AS rounds"),
        usual=lambda df: _clip_in_windows(df, threshold, max_passes),
        hot=lambda df: _clip_by_aggregates(df, threshold, max_passes),
    )


def _aggregate_baseline(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate baseline statistics per user. A null `kept` value marks a removed amount."""
    return df.groupBy("user_id").agg(
        F.count("kept").alias("kept_rows"),
        F.count_if(F.isnull("kept")).alias("removed_rows"),
        F.max("rounds").alias("rounds"),
        F.avg("kept").alias("base_avg_amount"),
        F.coalesce(stable_stddev("kept"), F.lit(0.0)).alias("base_std_amount"),
        *extra_aggs,
    )


def _is_outlier(amount_col: str, threshold: float) -> Column:
    max_deviation = f"base_std_amount * {threshold + _FLOAT_TOLERANCE}"
    return F.expr(
        f"base_std_amount > 0 AND abs({amount_col} - base_avg_amount) > {max_deviation}"
    )


def _clip_in_windows(df: DataFrame, threshold: float, max_passes: int) -> DataFrame:
    """Sigma-clip with window functions, for users whose rows fit in one task. All passes share one shuffle and sort."""
    window = Window.partitionBy("user_id")
    is_outlier = _is_outlier("kept", threshold)
    stats = {
        "base_avg_amount": F.avg("kept").over(window),
        "base_std_amount": F.stddev_samp("kept").over(window),
    }
    inlier_amount = F.when(is_outlier, None).otherwise(F.col("kept"))
    previous_pass = F.col("rounds")
    for pass_num in range(1, max_passes + 1):
        removal_pass = F.when(is_outlier, pass_num).otherwise(previous_pass)
        df = df.withColumns(stats).withColumns(
            {"kept": inlier_amount, "rounds": removal_pass}
        )
    return _aggregate_baseline(df)


def _clip_by_aggregates(df: DataFrame, threshold: float, max_passes: int) -> DataFrame:
    """Sigma-clip the few hot-key users. Each pass broadcasts one summary row per user to avoid shuffling their rows."""
    has_outliers = _is_outlier("low", threshold) | _is_outlier("high", threshold)
    is_inlier = F.expr("kept BETWEEN low AND high") & ~_is_outlier("kept", threshold)
    baseline_dfs, remaining_df = [], df
    for passes_left in range(max_passes, -1, -1):
        summary_df = _aggregate_baseline(
            remaining_df, F.min("kept").alias("low"), F.max("kept").alias("high")
        )
        summary_df = df.sparkSession.createDataFrame(summary_df.toArrow())
        needs_clipping = has_outliers & F.lit(passes_left > 0)
        baseline_dfs.append(summary_df.filter(~needs_clipping))
        if summary_df.filter(needs_clipping).isEmpty():
            break
        remaining_df = (
            df.drop("rounds")
            .join(F.broadcast(summary_df.filter(needs_clipping)), "user_id")
            .withColumns(
                {
                    "kept": F.when(is_inlier, F.col("kept")),
                    "rounds": F.col("rounds") + 1,
                }
            )
        )
    return union_all(baseline_dfs).drop("low", "high")
