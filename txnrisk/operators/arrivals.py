"""Compute features for newly arrived payments against a history that does not yet include them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.frames import (
    prefilter_by_grouped_keys,
    prefilter_by_keys,
    range_partition_and_sort,
)
from txnrisk.operators.cleaning import build_silver
from txnrisk.operators.features import SOURCE_COLUMNS, add_derived_features
from txnrisk.operators.ingest import ingest_transactions
from txnrisk.operators.profiles import (
    attach_merchant_profile,
    attach_user_profile,
    merchant_profile,
    user_profile,
)
from txnrisk.operators.skew import find_hot_keys, find_hot_keys_by_column
from txnrisk.operators.velocity import HORIZONS, Reach, revised_velocity
from txnrisk.sources.scratch import materialize_all

ARRIVAL_SCHEMA = schema.select_fields(schema.SILVER, *SOURCE_COLUMNS)
WINDOW_COLUMNS = ("transaction_id", "user_id", "timestamp", "amount")


@dataclass(frozen=True)
class History:
    """Cleaned historical transactions and the user and merchant profiles built from them."""

    payments: DataFrame
    users: DataFrame
    merchants: DataFrame

    @classmethod
    def of(cls, silver: DataFrame) -> "History":
        """Build the history from a materialized silver table."""
        return cls(
            silver,
            user_profile(silver, users=find_hot_keys(silver, "user_id")),
            merchant_profile(silver),
        )

    def stored_for_lookups(self) -> "History":
        """Materialize a copy sorted by time and by key, so each micro-batch can skip data it does not need."""
        payments = range_partition_and_sort(
            self.payments.select(*WINDOW_COLUMNS), "timestamp", "transaction_id"
        )
        tables = [
            payments,
            range_partition_and_sort(self.users, "user_id"),
            range_partition_and_sort(self.merchants, "merchant_id"),
        ]
        return History(*materialize_all(tables, "history"))


def filter_new_payments(
    raw_batch: DataFrame, existing_payments: DataFrame
) -> DataFrame:
    """Clean a raw batch and return the transactions whose IDs are not in `existing_payments`."""
    payments = build_silver(ingest_transactions(raw_batch, "delivery")).select(
        *ARRIVAL_SCHEMA.names
    )
    existing_ids = prefilter_by_keys(
        existing_payments.select("transaction_id"), raw_batch, ["transaction_id"]
    )
    return payments.join(existing_ids, "transaction_id", "left_anti")


def arrival_features(
    arrivals: DataFrame, history: History, previous_arrivals: DataFrame | None = None
) -> DataFrame:
    """Return the identifiers and 25 features for new cleaned payments. `arrivals` should be materialized.

    Profiles come only from the history, so new labels cannot leak into any feature. Velocity covers the
    history, `previous_arrivals` and `arrivals`.
    """
    if previous_arrivals is not None:
        existing_payments = history.payments.select(*WINDOW_COLUMNS).union(
            previous_arrivals.select(*WINDOW_COLUMNS)
        )
        history = replace(history, payments=existing_payments)
    return recompute_affected_features(arrivals, arrivals, Reach.of(arrivals), history)


def _filter_window_candidates(
    payments: DataFrame, latest_batch: DataFrame
) -> DataFrame:
    """Return a superset of the payments that can share a velocity window with a row in `latest_batch`.

    A few late payments can extend a batch's time range over the whole history, so each time bucket is filtered by user.
    """
    time_bucket = F.floor(F.unix_seconds("timestamp") / HORIZONS.longest)
    affected_buckets = latest_batch.select(
        "user_id",
        F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("_period"),
    )
    return prefilter_by_grouped_keys(
        payments.withColumn("_period", time_bucket),
        affected_buckets,
        "_period",
        "user_id",
    ).drop("_period")


def recompute_affected_features(
    arrivals: DataFrame, latest_batch: DataFrame, time_range: Reach, history: History
) -> DataFrame:
    """Recompute features for the `arrivals` whose windows contain a row from `latest_batch`, a subset of `arrivals`.

    Reads only the history in the batch's affected `time_range` and the profiles of these arrivals' users and merchants.
    """
    window_candidates = _filter_window_candidates(
        history.payments.select(*WINDOW_COLUMNS).filter(time_range.covers_timestamp()),
        latest_batch,
    )
    payments = arrivals.withColumn("is_reported", F.lit(True)).unionByName(
        window_candidates, allowMissingColumns=True
    )
    hot_users, hot_merchants = find_hot_keys_by_column(
        arrivals, ["user_id", "merchant_id"]
    )
    rows = revised_velocity(payments, latest_batch).filter("is_reported")
    rows = attach_user_profile(
        rows, prefilter_by_keys(history.users, latest_batch, ["user_id"]), hot_users
    )
    rows = attach_merchant_profile(
        rows,
        prefilter_by_keys(history.merchants, arrivals, ["merchant_id"]),
        hot_merchants,
    )
    return add_derived_features(rows).drop(schema.LABEL)
