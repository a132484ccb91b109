"""Readers for the input tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema

TABLES = {
    "transactions_raw": schema.BRONZE,
    "transaction_feed": schema.RAW,
    "feed_lines": schema.LANDING_LINES,
    "holdout_scores": schema.HOLDOUT_SCORES,
    "endpoint_requests": schema.ENDPOINT_REQUESTS,
    "model_trees": schema.MODEL_TREES,
    "training_runs": schema.TRAINING_RUNS,
    "metric_files": schema.METRIC_FILES,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[table]).parquet(input_path(data_dir, table))


def read_delivery(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Read a Parquet delivery using the raw schema and return it with a source name taken from the path's basename."""
    return spark.read.schema(schema.RAW).parquet(path), path.rstrip("/").rpartition(
        "/"
    )[2].removesuffix(".parquet")
