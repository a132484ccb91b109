"""Sessionize each user's fraudulent transactions into episodes to measure losses before first detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import money
from txnrisk.functions.utc import DAY
from txnrisk.operators.skew import with_group_aggregates


def fraud_episodes(frauds: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Return one row per episode: a sequence of a user's frauds with no gap longer than `gap_seconds`.

    `frauds` should be materialized and include predictions. `missed_frauds` and `lost_amount` cover the
    transactions before the episode's first flagged fraud. Frauds in the same time bucket of `gap_seconds` always
    share an episode, so they are pre-aggregated, limiting each user's window partition to one row per bucket.
    """
    sort_key = F.struct("timestamp", "transaction_id")
    gap_micros = gap_seconds * 10**6
    bucket_start = F.unix_micros("timestamp") - F.pmod(
        F.unix_micros("timestamp"), F.lit(gap_micros)
    )
    bucketed = frauds.withColumn(
        "period", F.struct("user_id", bucket_start.alias("start"))
    )
    flagged_sort_key = F.when(F.col("prediction") == 1, sort_key)
    with_first_flag = with_group_aggregates(
        bucketed, "period", "transaction_id", first_flag=(F.min, flagged_sort_key)
    )
    bucket_totals = (
        with_first_flag.withColumn(
            "is_early", F.col("first_flag").isNull() | (sort_key < F.col("first_flag"))
        )
        .groupBy("user_id", "period")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("frauds"),
            money.sum_amount_where().alias("total"),
            F.min("first_flag.timestamp").alias("flagged_at"),
            F.count_if("is_early").alias("early_frauds"),
            money.sum_amount_where("is_early").alias("early_total"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_episode = (
        F.unix_micros("first") - F.unix_micros(F.lag("last").over(user_window))
        <= gap_micros
    )
    not_yet_detected = F.col("detected_at").isNull() | (
        F.col("first") <= F.col("detected_at")
    )
    return (
        bucket_totals.withColumn(
            "start", F.when(is_same_episode, None).otherwise(F.col("first"))
        )
        .withColumn("started_at", F.max("start").over(user_window))
        .withColumn(
            "detected_at",
            F.min("flagged_at").over(Window.partitionBy("user_id", "started_at")),
        )
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("frauds").alias("fraud_count"),
            F.sum("total").alias("fraud_amount"),
            F.min("flagged_at").alias("detected_at"),
            F.sum(F.when(not_yet_detected, F.col("early_frauds"))).alias(
                "missed_frauds"
            ),
            F.sum(F.when(not_yet_detected, F.col("early_total"))).alias("lost_amount"),
        )
    )
