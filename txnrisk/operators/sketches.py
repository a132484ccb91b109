"""Approximate aggregations using mergeable sketches with bounded memory per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc
from txnrisk.functions.numeric import zero_if_missing
from txnrisk.operators.feature_checks import feature_name, filter_labelled
from txnrisk.schema import FEATURES, LABEL

# 2^13 registers give a standard error of about 1.2%; cardinalities up to a few hundred are exact.
HLL_PRECISION = 13
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _distinct_sketch(column: str, precision: int) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch ignores empty strings, which are valid ids."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
    )


def approx_distinct_counterparties(
    silver: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return the exact payment count and approximate distinct counterparty count for each user and merchant."""
    return (
        silver.selectExpr(
            "stack(2, 'user', user_id, merchant_id, 'merchant', merchant_id, user_id)"
            " AS (entity_type, entity_id, counterparty)"
        )
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_estimate(_distinct_sketch("counterparty", precision)).alias(
                "approx_distinct"
            ),
        )
    )


def approx_weekly_merchant_users(
    silver: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return the rolling 7-day payment count and approximate distinct users per merchant and transaction date.

    Each payment is added to one daily sketch, and each window merges up to seven daily sketches.
    """
    window_7d = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-6, 0)
    )
    return (
        silver.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", utc.date("timestamp").alias("txn_date"))
        .agg(
            F.count("*").alias("payments"),
            _distinct_sketch("user_id", precision).alias("users"),
        )
        .select(
            "merchant_id",
            "txn_date",
            F.sum("payments").over(window_7d).alias("txn_count_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(window_7d)).alias(
                "approx_users_7d"
            ),
        )
    )


def approx_feature_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_500
) -> DataFrame:
    """Estimate percentiles of each feature by label, with a rank error of at most row count / `accuracy`."""
    fractions = ", ".join(f"{pct} / 100" for pct in percentiles)
    sketches = (
        f"percentile_approx({zero_if_missing(name)}, array({fractions}), {accuracy})"
        for name in FEATURES
    )
    estimates_by_pct = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        filter_labelled(gold)
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.expr, sketches)).alias("features"),
        )
        .select(
            LABEL, "row_count", F.posexplode("features").alias("position", "estimates")
        )
        .select("*", F.explode(estimates_by_pct).alias("pct", "approx_value"))
        .select(
            LABEL,
            feature_name("position").alias("feature"),
            "pct",
            "row_count",
            "approx_value",
        )
    )
