"""Storage for training runs: parameters, metrics, and the metrics files read by the quality gate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.functions.frames import create_empty_df
from txnrisk.schema import DOUBLE, INT, LONG, STRING, struct
from txnrisk.sources import files
from txnrisk.sources.commits import MergeTable, VersionedTable
from txnrisk.sources.scratch import materialized

# Layout of the metrics files in the object store, which other tools read and write too.
EXPERIMENT_KEY = "create_experiment/%s/create_model_year_%d/run_id_%s/%s/metrics.json"
FACTORY_KEY = "create_factory/%s/%s_%s_%s/artifacts/metrics.json"
EXPERIMENT_FOLDER = "create_experiment"
RUN_FOLDER_PREFIX = "run_id_"
METRICS_FILE = "metrics.json"

RUN_PATH_SCHEMA = struct(tenant=STRING, model_name=STRING, run_year=INT, run_id=STRING)
RUN_RECORD_SCHEMA = struct(
    schema.TRAINING_RUNS,
    subsample=DOUBLE,
    colsample=DOUBLE,
    seed=LONG,
    test_size=DOUBLE,
    train_rows=LONG,
    test_rows=LONG,
    n_features=INT,
    fraud_rate_train=DOUBLE,
    top_features=ArrayType(struct(feature=STRING, importance=DOUBLE)),
    model_version=INT,
    tags=MapType(STRING, STRING),
    factory_metrics_path=STRING,
    experiment_metrics_path=STRING,
)


def run_start_year() -> Column:
    """Return the UTC year in which a run started."""
    return F.year(utc.date("started_at"))


def factory_metrics_key() -> Column:
    """Return the object key of the metrics file that the quality gate reads for a run."""
    return F.format_string(
        FACTORY_KEY,
        "model_name",
        "tenant",
        "model_name",
        utc.format_timestamp("started_at"),
    )


def experiment_metrics_key() -> Column:
    """Return the object key of the metrics file in a run's experiment directory."""
    return F.format_string(
        EXPERIMENT_KEY, "tenant", run_start_year(), "run_id", "model_name"
    )


def metrics_path_columns() -> dict[str, Column]:
    """Return the factory and experiment metrics path columns of a run record."""
    return {
        "factory_metrics_path": factory_metrics_key(),
        "experiment_metrics_path": experiment_metrics_key(),
    }


def object_path(root: str, key: str) -> str:
    """Return the storage path for an object key."""
    return "/".join([root, "objects", *map(files.path_segment, key.split("/"))])


def report_table(
    spark: SparkSession, root: str, run_id: str, report_name: str
) -> VersionedTable:
    """Return the table that stores one of a run's audit reports."""
    return VersionedTable(
        spark, f"{root}/reports/{files.path_segment(run_id)}/{report_name}"
    )


def run_records_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table with one `RUN_RECORD_SCHEMA` row per run."""
    return MergeTable(spark, f"{root}/runs", RUN_RECORD_SCHEMA, ["run_id"])


def read_run_record(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Read a run's record. The result is empty unless training has finished."""
    return run_records_table(spark, root).read().filter(F.col("run_id") == run_id)


def write_run_metrics(metrics_df: DataFrame, root: str) -> None:
    """Write each run's identifiers and eight metrics, overwriting only those runs' partitions.

    Records go to a JSON table partitioned by tenant, model, year and run. Spark cannot set output file names,
    so each record (a few hundred bytes) is then copied to the run's experiment and factory keys.
    """
    spark = metrics_df.sparkSession
    body = F.to_json(F.struct(*schema.METRICS.names), {"ignoreNullFields": False})
    with materialized(
        metrics_df.withColumn("run_year", run_start_year()), "metrics"
    ) as runs_df:
        writer = runs_df.select(
            *RUN_PATH_SCHEMA.names, *schema.METRICS.names
        ).write.partitionBy(*RUN_PATH_SCHEMA.names)
        writer.option("partitionOverwriteMode", "dynamic").json(
            f"{root}/metrics", "overwrite", ignoreNullFields=False
        )
        for text, *keys in runs_df.select(
            body, experiment_metrics_key(), factory_metrics_key()
        ).toLocalIterator():
            for key in keys:
                files.write_text(spark, object_path(root, key), text)


def read_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Read all metrics records with their tenant, model, year and run partition columns."""
    read_schema = struct(
        schema.select_fields(RUN_PATH_SCHEMA, "run_id"), RUN_PATH_SCHEMA, schema.METRICS
    )
    if not files.exists(spark, f"{root}/metrics"):
        return create_empty_df(spark, read_schema)
    # Partition paths do not distinguish empty strings from nulls, and run identifiers are never null.
    return (
        spark.read.schema(read_schema)
        .json(f"{root}/metrics")
        .fillna("")
        .select(*read_schema.names)
    )


def read_metric_file(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Read one metrics file by key without listing other files. The result is empty if the file is missing."""
    if not files.exists(spark, object_path(root, key)):
        return create_empty_df(spark, schema.METRIC_FILES)
    files_df = spark.read.load(object_path(root, key), "binaryFile")
    return _as_metric_files(files_df, F.lit(key))


def read_metric_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all metrics files as `object_key`, `body` and `written_at` columns."""
    path = f"{root}/objects"
    if not files.exists(spark, path):
        return create_empty_df(spark, schema.METRIC_FILES)
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=METRICS_FILE
    )
    return _as_metric_files(
        files_df,
        F.url_decode(F.substr("path", F.lit(len(files.qualify_path(spark, path)) + 2))),
    )


def _as_metric_files(files_df: DataFrame, key: Column) -> DataFrame:
    return files_df.select(
        key, F.col("content").cast("string"), "modificationTime"
    ).toDF(*schema.METRIC_FILES.names)
