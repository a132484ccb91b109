"""User and merchant profiles aggregated over the full transaction history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import money
from txnrisk.functions.numeric import stable_stddev
from txnrisk.operators.skew import HotKeys, find_hot_keys
from txnrisk.schema import DOUBLE, LABEL, LONG, struct

MERCHANT_TOTALS_SCHEMA = struct(
    payments=LONG, cents=LONG, sub_cents=DOUBLE, labelled=LONG, frauds=LONG
)


def user_profile(
    silver: DataFrame, *feature_names: str, users: HotKeys | None = None
) -> DataFrame:
    """Aggregate transaction count, amount statistics, distinct merchants, foreign/night rates and fraud count per user.

    Pass `feature_names` to compute a subset. Partial aggregates per user and merchant are wider than the input rows and
    nearly as numerous, so when hot keys are given in `users`, only their rows are pre-aggregated before the shuffle.
    """
    aggregations = {
        "user_txn_count": F.count("*"),
        "user_avg_amount": money.avg_amount(),
        "user_std_amount": stable_stddev("amount"),
        "user_max_amount": F.max("amount"),
        "user_unique_merchants": F.count_distinct("merchant_id"),
        "user_foreign_txn_rate": F.avg("is_foreign"),
        "user_night_txn_rate": F.avg("is_night"),
        "user_prior_fraud_count": F.sum(LABEL),
    }

    def aggregate_by_user(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            *(aggregations[name].alias(name) for name in feature_names or aggregations)
        )

    if users is None:
        return aggregate_by_user(silver)
    return users.route(
        silver,
        usual=lambda rows: aggregate_by_user(rows.repartition("user_id")),
        hot=aggregate_by_user,
    )


def merchant_contribution() -> dict[str, Column]:
    """Return one payment's additive measures for `MERCHANT_TOTALS_SCHEMA`, which can be accumulated or retracted."""
    return {
        "payments": F.lit(1),
        "cents": money.cents(),
        "sub_cents": money.sub_cents(),
        "labelled": F.isnotnull(LABEL).cast("int"),
        "frauds": F.coalesce(LABEL, F.lit(0)),
    }


def merchant_totals(
    payments: DataFrame, *group_columns: str, sign: Column | int = 1
) -> DataFrame:
    """Sum the `MERCHANT_TOTALS_SCHEMA` measures by merchant and `group_columns`; a `sign` of -1 retracts a payment."""
    sums = (
        F.sum(value * sign).alias(name)
        for name, value in merchant_contribution().items()
    )
    return payments.groupBy(*group_columns, "merchant_id").agg(*sums)


def merchant_features(totals: DataFrame) -> DataFrame:
    """Replace the `MERCHANT_TOTALS_SCHEMA` columns with count, mean amount and fraud rate; undefined means are null."""
    return totals.withColumns(
        {
            "merchant_txn_count": F.col("payments"),
            "merchant_avg_amount": money.mean("cents", "sub_cents", "payments"),
            "merchant_fraud_rate": F.try_divide("frauds", "labelled"),
        }
    ).drop(*MERCHANT_TOTALS_SCHEMA.names)


def merchant_profile(silver: DataFrame) -> DataFrame:
    """Compute transaction count, mean amount and unsmoothed fraud rate per merchant; null IDs form one group."""
    return merchant_features(merchant_totals(silver))


def attach_user_profile(
    rows: DataFrame, profiles: DataFrame, users: HotKeys | None = None
) -> DataFrame:
    """Join the user's profile to each row; unmatched users get nulls."""
    return (users or find_hot_keys(rows, "user_id")).join(
        rows, profiles, spread_by="transaction_id"
    )


def attach_merchant_profile(
    rows: DataFrame, profiles: DataFrame, hot_merchants: HotKeys | None = None
) -> DataFrame:
    """Join the merchant's profile to each row; unmatched or null merchant IDs get nulls."""
    return (hot_merchants or find_hot_keys(rows, "merchant_id")).join(
        rows, profiles, spread_by="transaction_id"
    )
