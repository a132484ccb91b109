"""Incremental updates of the silver table and its downstream tables.

A merge into silver records the previous values of each changed payment. Downstream tables consume
these change records and rewrite only the affected rows. Every step is committed under its delivery
or batch label, so an interrupted job can be rerun safely.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.functions.frames import prefilter_by_keys
from txnrisk.operators import features, profiles
from txnrisk.operators.arrivals import WINDOW_COLUMNS
from txnrisk.operators.cleaning import get_latest_versions, is_valid, standardize
from txnrisk.operators.ingest import ingest_transactions, add_lineage_columns
from txnrisk.operators.skew import HotKeys, find_hot_keys, hot_keys_from_profile
from txnrisk.operators.velocity import Reach, revised_velocity
from txnrisk.plans.landing import append_delivery
from txnrisk.sources.commits import DELETED_COLUMN, AppendTable, MergeTable
from txnrisk.sources.scratch import materialized

log = logging.getLogger(__name__)

# The grouping keys and values that a payment contributes to merchant totals and velocity features.
AGGREGATE_INPUT_SCHEMA = schema.select_fields(
    schema.SILVER, "user_id", "merchant_id", "amount", "timestamp", schema.LABEL
)
LEDGER_SCHEMA = schema.struct(
    schema.select_fields(schema.SILVER, "transaction_id", "ingestion_ts"),
    AGGREGATE_INPUT_SCHEMA,
)
MERCHANT_LEDGER_SCHEMA = schema.struct(
    schema.select_fields(schema.SILVER, "merchant_id"), profiles.MERCHANT_TOTALS_SCHEMA
)

# Default partition for transaction ids that never had a valid row.
_UNDATED = 0


class SilverTable:
    """Cleaned transactions with upsert and delete support. `columns=LEDGER_SCHEMA` stores only the ledger columns.

    Rows are partitioned by payment `week` and sorted by id. A payment that moves to another week leaves a
    tombstone with a null `ingestion_ts` in its old partition, so each partition can be read independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType = schema.SILVER
    ):
        table_schema = schema.struct(
            columns, previous=AGGREGATE_INPUT_SCHEMA, week=schema.INT
        )
        self._table = MergeTable(
            spark, path, table_schema, ["transaction_id", "week"], partition_by=["week"]
        )
        self._tie_break = [
            name for name in schema.PAYMENT.names[1:] if name in columns.names
        ]

    def read(self, time_range: Reach | None = None) -> DataFrame:
        """Return the current cleaned transactions, optionally filtered to `time_range`."""
        df = (
            self._table.read(time_range.covers_week()).filter(
                time_range.covers_timestamp()
            )
            if time_range
            else self._table.read()
        )
        return df.drop("previous", "week")

    def replace(self, silver: DataFrame, label: str) -> None:
        """Overwrite the table with a fully built silver DataFrame."""
        metadata_columns = {
            "previous": F.lit(None).cast(AGGREGATE_INPUT_SCHEMA),
            "week": utc.week_number("timestamp"),
        }
        self._table.replace(silver.withColumns(metadata_columns), label)

    def merge(self, bronze: DataFrame, label: str, always_newer: bool = False) -> None:
        """Upsert valid rows and delete the ids whose incoming row is invalid.

        Unless `always_newer` is set, a row is ignored if its id was stored or deleted with the same or a later
        ingestion timestamp, so out-of-order and duplicate rows are safe to merge.
        """
        if self._table.has(label):
            return
        existing = self._table.lookup(bronze).filter("ingestion_ts IS NOT NULL")
        existing = existing.select(
            "transaction_id",
            F.col("ingestion_ts").alias("stored_ts"),
            F.col("week").alias("stored_week"),
            F.when(
                ~F.col(DELETED_COLUMN), F.struct(*AGGREGATE_INPUT_SCHEMA.names)
            ).alias("previous"),
        )
        incoming = standardize(get_latest_versions(bronze, self._tie_break)).join(
            existing, "transaction_id", "left"
        )
        if not always_newer:
            incoming = incoming.filter(
                F.col("stored_ts").isNull()
                | (F.col("ingestion_ts") > F.col("stored_ts"))
            )
        target_week = F.coalesce(
            F.when(is_valid(), utc.week_number("timestamp")),
            "stored_week",
            F.lit(_UNDATED),
        )
        affected_weeks = F.array_distinct(
            F.array_compact(F.array("new_week", "stored_week"))
        )
        updates = incoming.withColumn("new_week", target_week).withColumn(
            "week", F.explode(affected_weeks)
        )
        is_target_week = F.col("week") == F.col("new_week")
        target_week_columns = {
            name: F.when(is_target_week, F.col(name))
            for name in ("ingestion_ts", "previous")
        }
        self._table.merge(
            updates.withColumns(
                {DELETED_COLUMN: ~(is_valid() & is_target_week)} | target_week_columns
            ),
            label,
        )

    def movements(self, label: str) -> DataFrame:
        """Return a merge's aggregate inputs as signed deltas: `sign` is 1 for additions and -1 for retractions."""
        current = F.when(
            ~F.col(DELETED_COLUMN), F.struct(*AGGREGATE_INPUT_SCHEMA.names)
        ).alias("current")
        return (
            self._table.changes(label)
            .select(current, "previous")
            .selectExpr("stack(2, 1, current, -1, previous) AS (sign, footprint)")
            .filter(F.col("footprint").isNotNull())
            .select("footprint.*", "sign")
        )

    def deleted_ids(self, label: str) -> DataFrame:
        """Return the ids of the existing rows that a merge deleted."""
        return (
            self._table.changes(label)
            .filter(F.col(DELETED_COLUMN) & F.col("previous").isNotNull())
            .select("transaction_id")
        )

    def change_counts(self, label: str) -> dict[str, int]:
        """Count the rows that a merge `inserted`, `replaced` and `deleted`."""
        existed_before = F.col("previous").isNotNull()
        exists_after = ~F.col(DELETED_COLUMN)
        counts = self._table.changes(label).agg(
            F.count_if(exists_after & ~existed_before).alias("inserted"),
            F.count_if(exists_after & existed_before).alias("replaced"),
            F.count_if(existed_before & ~exists_after).alias("deleted"),
        )
        return counts.first().asDict()


def merge_delivery(
    silver: SilverTable, delivery: DataFrame, delivery_id: str
) -> dict[str, int]:
    """Merge a raw delivery into silver, treating its rows as the latest versions, and return the change counts."""
    silver.merge(
        ingest_transactions(delivery, delivery_id), delivery_id, always_newer=True
    )
    counts = silver.change_counts(delivery_id)
    log.info("Delivery %s merged into silver: %s", delivery_id, counts)
    return counts


def update_merchant_totals(table: MergeTable, silver: SilverTable, label: str) -> None:
    """Apply a merge's deltas to the merchant totals, including the null merchant id, without reading history."""
    if table.has(label):
        return
    deltas = silver.movements(label)
    existing = table.lookup(deltas).filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    totals = (
        profiles.merchant_totals(deltas, sign=F.col("sign"))
        .unionByName(existing)
        .groupBy("merchant_id")
        .agg(
            *(F.sum(name).alias(name) for name in profiles.MERCHANT_TOTALS_SCHEMA.names)
        )
    )
    table.merge(totals.withColumn(DELETED_COLUMN, F.col("payments") == 0), label)


def update_velocity(table: MergeTable, silver: SilverTable, label: str) -> None:
    """Recompute velocity for rows whose windows a merge affected, reading only the relevant week partitions."""
    deltas = silver.movements(label)
    payments_in_range = silver.read(Reach.of(deltas))
    required_columns = [
        name
        for name in payments_in_range.columns
        if name in (*WINDOW_COLUMNS, *table.columns.names)
    ]
    # Materialize first: velocity scans the payments several times, and each scan would reapply the merges to the snapshot.
    with materialized(
        payments_in_range.select(*required_columns), "nearby-payments"
    ) as payments:
        table.merge(
            revised_velocity(payments, deltas),
            label,
            deleted_keys=silver.deleted_ids(label),
        )


class CurrentTables:
    """The bronze, silver, profile and gold tables under one root, updated incrementally for each delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.bronze = AppendTable(spark, f"{root}/bronze", schema.BRONZE)
        self.silver = SilverTable(spark, f"{root}/silver")
        self.user_profiles = MergeTable(
            spark, f"{root}/user_profiles", schema.USER_PROFILE, ["user_id"]
        )
        self.merchant_totals = MergeTable(
            spark, f"{root}/merchant_totals", MERCHANT_LEDGER_SCHEMA, ["merchant_id"]
        )
        self.gold = MergeTable(spark, f"{root}/gold", schema.GOLD, ["transaction_id"])

    def apply(
        self, delivery: DataFrame, source: str, delivery_id: str
    ) -> dict[str, int]:
        """Apply a raw delivery to all tables. If interrupted, retry it before applying any other delivery."""
        append_delivery(self.bronze, delivery, source, delivery_id)
        counts = merge_delivery(self.silver, delivery, delivery_id)
        self.update_gold(delivery_id)
        return counts

    def rebuild_user_profiles(self, label: str) -> None:
        """Rebuild the user profiles from the full silver table."""
        self.user_profiles.replace(profiles.user_profile(self.silver.read()), label)

    def rebuild_gold(self, label: str, as_of: datetime | None = None) -> None:
        """Rebuild the user profiles, merchant totals and gold from the full silver table."""
        self.rebuild_user_profiles(label)
        self.merchant_totals.replace(
            profiles.merchant_totals(self.silver.read()), label
        )
        self.gold.replace(features.build_gold(self.silver.read(), as_of), label)

    def update_user_profiles(self, label: str) -> None:
        """Recompute the profiles of users affected by a silver merge, in one pass over silver."""
        self._store_user_profiles(self._touched_history(label)[0], label)

    def update_gold(self, label: str) -> None:
        """Propagate a silver merge to both profile tables and gold, in one pass over silver and one over gold.

        Rows of affected users are fully recomputed. For other rows of affected merchants, only the merchant
        features are updated. The remaining rows are not rewritten and keep their `gold_ts`.
        """
        if self.gold.has(label):
            return
        update_merchant_totals(self.merchant_totals, self.silver, label)
        merchant_profiles = profiles.merchant_features(self.merchant_totals.read())
        hot_merchants = hot_keys_from_profile(
            merchant_profiles, "merchant_id", "merchant_txn_count"
        )
        history, hot_users = self._touched_history(label)
        with materialized(
            history.select(*features.SOURCE_COLUMNS), "touched-users"
        ) as history:
            self._store_user_profiles(history, label)
            changed_users = self.user_profiles.changes(label).drop(DELETED_COLUMN)
            user_rows = features.with_user_history(history, changed_users, hot_users)
            user_rows = features.add_derived_features(
                profiles.attach_merchant_profile(
                    user_rows, merchant_profiles, hot_merchants
                )
            )

            changed_merchants = profiles.merchant_features(
                self.merchant_totals.changes(label).drop(DELETED_COLUMN)
            )
            other_rows = prefilter_by_keys(
                self.gold.read().drop(*schema.MERCHANT_FEATURES, "gold_ts"),
                changed_merchants,
                ["merchant_id"],
            )
            # A large delivery affects nearly every merchant but leaves few users unchanged, so also prefilter by user.
            unchanged_users = (
                self.user_profiles.read()
                .select("user_id")
                .join(changed_users, "user_id", "left_anti")
            )
            other_rows = prefilter_by_keys(other_rows, unchanged_users, ["user_id"])
            other_rows = hot_users.join(
                other_rows,
                changed_users.select("user_id"),
                "transaction_id",
                "left_anti",
            )
            merchant_rows = features.fill_feature_defaults(
                hot_merchants.join(
                    other_rows, changed_merchants, "transaction_id", "inner"
                )
            )
            updates = add_lineage_columns(user_rows.unionByName(merchant_rows), "gold")
            self.gold.merge(updates, label, self.silver.deleted_ids(label))

    def _touched_history(self, label: str) -> tuple[DataFrame, HotKeys]:
        """Return all current payments of the users affected by a merge, and the hot keys among those users.

        The full history is needed because max and distinct count do not support retraction. Per-user row counts
        are derived from the stored profiles and the deltas.
        """
        deltas = self.silver.movements(label).select("user_id", "sign")
        txn_counts = (
            self.user_profiles.read().select("user_id", "user_txn_count").union(deltas)
        )
        hot_users = find_hot_keys(txn_counts, "user_id", F.col("user_txn_count"))
        payments = prefilter_by_keys(self.silver.read(), deltas, ["user_id"])
        return (
            hot_users.join(
                payments,
                deltas.select("user_id").distinct(),
                "transaction_id",
                "left_semi",
            ),
            hot_users,
        )

    def _store_user_profiles(self, history: DataFrame, label: str) -> None:
        changed_users = self.silver.movements(label).select("user_id").distinct()
        updates = changed_users.join(profiles.user_profile(history), "user_id", "left")
        self.user_profiles.merge(
            updates.withColumn(DELETED_COLUMN, F.col("user_txn_count").isNull()), label
        )
