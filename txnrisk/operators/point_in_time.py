"""Point-in-time profiles that avoid leakage from a row's own label or from future data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.operators import features, profiles
from txnrisk.operators.cleaning import dedup_transactions, is_valid
from txnrisk.operators.running import with_cumulative_sums
from txnrisk.operators.skew import HotKeys, find_hot_keys, find_hot_keys_by_column
from txnrisk.operators.velocity import with_velocity


def prior_user_features(
    silver: DataFrame, hot_users: HotKeys | None = None
) -> DataFrame:
    """Compute each transaction's user profile, amount ratio and z-score from strictly earlier payments.

    Amounts are summed as offsets from the user's first amount. That amount is in every non-empty history,
    so the variance avoids catastrophic cancellation and is exactly 0 while all amounts are equal.
    """
    hot_users = hot_users or find_hot_keys(silver, "user_id")
    with_event_time = silver.withColumn("moment", F.unix_micros("timestamp"))
    first_amounts = with_event_time.groupBy("user_id").agg(
        F.min(F.struct("moment", "amount"))["amount"].alias("first_amount")
    )
    payments = with_event_time.select(
        "transaction_id",
        "user_id",
        "moment",
        "amount",
        "is_foreign",
        "is_night",
        schema.LABEL,
    )
    first_visits = (
        with_event_time.filter(F.col("merchant_id").isNotNull())
        .groupBy("user_id", "merchant_id")
        .agg(F.min("moment").alias("moment"))
        .select("user_id", "moment", F.lit(1).alias("first_visit"))
    )
    events = hot_users.join(
        payments, first_amounts, spread_by="transaction_id"
    ).unionByName(first_visits, True)
    offset = F.col("amount") - F.col("first_amount")
    measures = {
        "user_txn_count": F.col("first_visit").isNull().cast("int"),
        "user_unique_merchants": F.col("first_visit"),
        "user_prior_fraud_count": F.col(schema.LABEL),
        "offsets": offset,
        "squared_offsets": offset * offset,
        "foreign": F.col("is_foreign"),
        "foreign_known": F.col("is_foreign").isNotNull().cast("int"),
        "nights": F.col("is_night"),
    }
    txn_count = F.col("user_txn_count")
    mean_offset = F.try_divide("offsets", txn_count)
    sum_squared_deviations = F.greatest(
        F.col("squared_offsets") - F.col("offsets") * mean_offset, F.lit(0.0)
    )
    return (
        with_cumulative_sums(
            events, hot_users, "moment", measures, include_present=False
        )
        .filter(F.col("first_visit").isNull())
        .withColumns(
            {
                "user_avg_amount": F.col("first_amount") + mean_offset,
                "user_std_amount": F.when(
                    txn_count > 1, F.sqrt(sum_squared_deviations / (txn_count - 1))
                ),
                "user_foreign_txn_rate": F.try_divide("foreign", "foreign_known"),
                "user_night_txn_rate": F.try_divide("nights", txn_count),
            }
        )
        .transform(features.amount_ratio)
        .transform(features.amount_zscore)
        .transform(features.fill_feature_defaults)
        .select(
            "transaction_id",
            "user_id",
            *schema.USER_FEATURES,
            "amount_vs_avg_ratio",
            "amount_zscore"
        )
    )


def prior_merchant_features(
    silver: DataFrame, hot_merchants: HotKeys | None = None
) -> DataFrame:
    """Compute each transaction's merchant profile from strictly earlier payments."""
    hot_merchants = hot_merchants or find_hot_keys(silver, "merchant_id")
    payments = silver.select(
        "transaction_id",
        "merchant_id",
        "amount",
        schema.LABEL,
        F.unix_micros("timestamp").alias("moment"),
    )
    has_merchant = F.col("merchant_id").isNotNull()
    measures = profiles.merchant_contribution()
    return (
        with_cumulative_sums(
            payments.filter(has_merchant),
            hot_merchants,
            "moment",
            measures,
            include_present=False,
        )
        .unionByName(
            payments.filter(~has_merchant).withColumns(
                dict.fromkeys(measures, F.lit(0))
            )
        )
        .transform(profiles.merchant_features)
        .transform(features.fill_feature_defaults)
        .select("transaction_id", "merchant_id", *schema.MERCHANT_FEATURES)
    )


def point_in_time_gold(silver: DataFrame) -> DataFrame:
    """Return each transaction's identifiers, 25 features and label, using point-in-time user and merchant profiles."""
    hot_users, hot_merchants = find_hot_keys_by_column(
        silver, ["user_id", "merchant_id"]
    )
    return (
        with_velocity(silver.select(*features.SOURCE_COLUMNS), users=hot_users)
        .join(prior_user_features(silver, hot_users).drop("user_id"), "transaction_id")
        .join(
            prior_merchant_features(silver, hot_merchants).drop("merchant_id"),
            "transaction_id",
        )
        .transform(features.encode_category)
        .transform(features.select_features)
    )


def merchant_snapshots(
    bronze: DataFrame, load_dates: Sequence[date] | None = None
) -> DataFrame:
    """Build merchant profile snapshots as of the given load dates, defaulting to every load date.

    Each version of a payment is added on its load date and retracted on the next version's load date,
    so all snapshots are computed in one pass. Window partitions hold at most one row per calendar day.
    """
    with_load_date = bronze.withColumn("day", utc.date("ingestion_ts"))
    snapshot_dates = with_load_date.select("day").distinct()
    if load_dates is not None:
        with_load_date = with_load_date.filter(F.col("day") <= max(load_dates))
        snapshot_dates = snapshot_dates.filter(F.col("day").isin(*load_dates))
    next_change_date = F.lead("day")
    versions = (
        dedup_transactions(
            with_load_date.filter(F.col("transaction_id").isNotNull()),
            ["transaction_id", "day"],
        )
        .withColumn(
            "replaced_on",
            next_change_date.over(Window.partitionBy("transaction_id").orderBy("day")),
        )
        .filter(is_valid() & F.col("merchant_id").isNotNull())
    )
    deltas = versions.selectExpr(
        "merchant_id",
        "amount",
        schema.LABEL,
        "stack(2, day, 1, replaced_on, -1) AS (day, sign)",
    ).filter(F.col("day").isNotNull())
    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    running_totals = (
        profiles.merchant_totals(deltas, "day", sign=F.col("sign"))
        .withColumns(
            {
                name: F.sum(name).over(merchant_window)
                for name in profiles.MERCHANT_TOTALS_SCHEMA.names
            }
        )
        .withColumn("changes_on", next_change_date.over(merchant_window))
        .filter(F.col("payments") > 0)
        .withColumn("calendar", snapshot_dates.agg(F.collect_list("day")).scalar())
    )
    effective_dates = F.expr(
        "filter(calendar, d -> d >= day AND (changes_on IS NULL OR d < changes_on))"
    )
    return profiles.merchant_features(running_totals).select(
        F.explode(effective_dates).alias("snapshot_date"),
        *schema.MERCHANT_PROFILE.names
    )
