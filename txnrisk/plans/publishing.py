"""Jobs that publish derived tables for downstream consumers. Each returns the table as stored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txnrisk.functions import utc
from txnrisk.functions.frames import create_empty_df
from txnrisk.learning.forest import StoredModels
from txnrisk.learning.scoring import score_with_latest_model
from txnrisk.operators.point_in_time import merchant_snapshots
from txnrisk.operators.quality import cleaning_rejects
from txnrisk.operators.velocity import latest_user_features
from txnrisk.sources.commits import VersionedTable


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the `VersionedTable` at `path`; readers see the previous version until the write completes."""
    return VersionedTable(df.sparkSession, path).replace(df)


def quarantine_rejects(bronze: DataFrame, path: str) -> DataFrame:
    """Publish the full bronze rows rejected during cleaning, each with its rejection reason."""
    return publish(cleaning_rejects(bronze), path)


def publish_user_lookup(silver: DataFrame, path: str) -> DataFrame:
    """Publish each user's current velocity and latest payment for callers of the scoring endpoint."""
    return publish(latest_user_features(silver), path)


def publish_scores(gold: DataFrame, trees: DataFrame, path: str) -> DataFrame:
    """Score every transaction with the latest stored model and overwrite the published scores."""
    return publish(
        score_with_latest_model(
            gold, StoredModels(trees, newest_only=True), "transaction_id"
        ),
        path,
    )


def backfill_merchant_profiles(
    bronze: DataFrame, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite only the merchant snapshot partitions for `dates`, which defaults to all ingestion dates."""
    snapshots = merchant_snapshots(bronze, dates)
    spark = bronze.sparkSession
    observation = Observation()
    rebalanced = snapshots.hint("rebalance", "snapshot_date").observe(
        observation, F.collect_set("snapshot_date").alias("days")
    )
    rebalanced.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "snapshot_date"
    )
    if dates is None:
        dates = [
            day
            for (day,) in bronze.select(utc.date("ingestion_ts")).distinct().collect()
        ]
    # Dynamic partition overwrite skips dates with no rows, so clear their stale snapshots explicitly.
    for day in set(dates) - set(observation.get.get("days") or ()):
        create_empty_df(spark, snapshots.drop("snapshot_date").schema).write.parquet(
            f"{path}/snapshot_date={day}", "overwrite"
        )
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)
