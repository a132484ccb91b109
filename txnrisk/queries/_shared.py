"""Shared helpers that build silver and gold from a data directory's transaction history, as input to most queries."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.cleaning import build_silver
from txnrisk.operators.features import SOURCE_COLUMNS, build_gold
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import materialize

HISTORY_TABLE = "transactions_raw"
FEED_TABLE = "transaction_feed"


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transaction history as a lazy DataFrame, for operators that scan it once."""
    return build_silver(read_input(spark, data_dir, HISTORY_TABLE))


def materialize_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given silver columns for repeated scans. Defaults to the feature source columns."""
    return materialize(
        silver(spark, data_dir).select(*(columns or SOURCE_COLUMNS)), "silver"
    )


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold features as a lazy DataFrame, for operators that scan them once."""
    return build_gold(materialize_silver(spark, data_dir))


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the gold features for repeated scans."""
    return materialize(gold(spark, data_dir), "gold")
