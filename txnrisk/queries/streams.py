"""Streaming job backfills that replay a full table in several batches, restarting after each."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.learning.forest import StoredModels
from txnrisk.operators.features import SOURCE_COLUMNS
from txnrisk.queries._shared import FEED_TABLE, HISTORY_TABLE, materialize_silver
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import create_scratch_dir
from txnrisk.streaming import monitors, scoring, tables
from txnrisk.streaming.job import (
    StreamJob,
    split_into_arbitrary_batches,
    in_stored_order,
    split_into_time_ordered_batches,
)


def _replay(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, table: str, *inputs
) -> DataFrame:
    job = job_type(spark, create_scratch_dir(spark, "stream"), *inputs)
    return job.replay(split_into_arbitrary_batches(read_input(spark, data_dir, table)))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each valid landing-file line into bronze exactly once and return the table."""
    return _replay(tables.BronzeStream, spark, data_dir, "feed_lines")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into silver, allowing out-of-order record versions, and return the table."""
    return _replay(tables.SilverStream, spark, data_dir, HISTORY_TABLE)


def stream_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity features per transaction, updated as late and corrected payments arrive in ingestion order."""
    job = tables.VelocityStream(spark, create_scratch_dir(spark, "stream"))
    return job.replay(
        split_into_time_ordered_batches(
            read_input(spark, data_dir, HISTORY_TABLE), "ingestion_ts"
        )
    )


def stream_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant profiles, updated as fraud reports and corrections arrive."""
    return _replay(tables.MerchantProfileStream, spark, data_dir, HISTORY_TABLE)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics for the raw stream: volume, fraud, missing labels, invalid rows and mean amount."""
    return _replay(monitors.HourlyQualityStream, spark, data_dir, HISTORY_TABLE)


def stream_endpoint_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request once and report rejected and flagged requests per model and hour."""
    models = StoredModels(read_input(spark, data_dir, "model_trees"))
    return _replay(
        monitors.EndpointStream, spark, data_dir, "endpoint_requests", models
    )


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new payment in the delivery with the latest model, updating scores as late payments arrive."""
    model = StoredModels(read_input(spark, data_dir, "model_trees"), newest_only=True)
    return _replay(
        scoring.FeedScoreStream,
        spark,
        data_dir,
        FEED_TABLE,
        materialize_silver(spark, data_dir),
        model,
    )


def stream_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new payments in arrival order and return each one's final status: alert, cleared or too late."""
    model = StoredModels(read_input(spark, data_dir, "model_trees"), newest_only=True)
    history_df = materialize_silver(spark, data_dir, *SOURCE_COLUMNS, "ingestion_ts")
    job = scoring.ArrivalAlertStream(
        spark, create_scratch_dir(spark, "stream"), history_df, model
    )
    return job.replay(in_stored_order(read_input(spark, data_dir, FEED_TABLE)))
