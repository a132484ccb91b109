"""Run metrics parsing and the quality gate that decides which models can be served."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import strict_json, utc
from txnrisk.functions.numeric import finite_or_null
from txnrisk.learning.metrics import METRIC_DIGITS
from txnrisk.sources.run_store import (
    EXPERIMENT_FOLDER,
    METRICS_FILE,
    RUN_FOLDER_PREFIX,
    factory_metrics_key,
)

MIN_AUC = 0.90
DEPLOY = "deploy_model"
REJECT = "model_quality_failed"


def decision(auc: Column, threshold: float = MIN_AUC) -> Column:
    """Return the gate decision for an already rounded AUC. Fails closed: null and NaN are rejected."""
    return F.when(finite_or_null(auc) >= threshold, DEPLOY).otherwise(REJECT)


def with_gate_forecast(auc_bounds: DataFrame, threshold: float = MIN_AUC) -> DataFrame:
    """Add `gate`, the expected outcome (pass, fail or unsure) for an AUC between `auc_low` and `auc_high`."""
    min_unrounded_auc = round(threshold - 0.5 / 10**METRIC_DIGITS, METRIC_DIGITS + 1)
    forecast = F.when(F.col("auc_low") >= min_unrounded_auc, "pass")
    forecast = forecast.when(F.col("auc_high") >= min_unrounded_auc, "unsure")
    return auc_bounds.withColumn("gate", forecast.otherwise("fail"))


def parse_metric_files(
    files: DataFrame, metric_names: Sequence[str] = schema.SCORES
) -> DataFrame:
    """Parse each file's JSON `body` into metric columns. Non-finite or wrongly typed values become null."""
    types = {
        name: schema.METRICS[name].dataType.simpleString() for name in metric_names
    }
    cols = (
        finite_or_null(strict_json.number(f"members.{name}", dtype)).alias(name)
        for name, dtype in types.items()
    )
    parsed = strict_json.with_json_members(
        files, "body", metric_names, "members", allow_nan=True
    )
    return parsed.select("object_key", "written_at", *cols)


def read_run_metrics(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Read the eight metrics from each run's factory metrics file. A missing file or unreadable AUC gives AUC 0."""
    metrics = parse_metric_files(files, schema.METRICS.names)
    run_metrics = runs.join(
        metrics, factory_metrics_key() == F.col("object_key"), "left"
    )
    return run_metrics.select("run_id", *schema.METRICS.names).fillna(0.0, ["roc_auc"])


def apply_quality_gate(
    runs: DataFrame, files: DataFrame, threshold: float = MIN_AUC
) -> DataFrame:
    """Check each run's factory metrics file, adding `file_found`, `readable`, `model_auc` and `decision`.

    `model_auc` defaults to 0 if the file is missing or its AUC is unreadable.
    """
    metrics = parse_metric_files(files, ["roc_auc"])
    auc = F.coalesce("roc_auc", F.lit(0.0))
    return runs.join(
        metrics, factory_metrics_key() == F.col("object_key"), "left"
    ).select(
        *runs.columns,
        F.col("object_key").isNotNull().alias("file_found"),
        F.col("roc_auc").isNotNull().alias("readable"),
        auc.alias("model_auc"),
        decision(F.col("roc_auc"), threshold).alias("decision"),
    )


def get_serving_entries(passed_runs: DataFrame) -> DataFrame:
    """Return the latest passing run, its serving name and the deployment count for each tenant and model."""
    latest_run = F.max(F.struct("started_at", "run_id", "model_auc"))
    served_model = F.concat_ws("-", "model_name", utc.format_date("started_at")).alias(
        "served_model"
    )
    return (
        passed_runs.groupBy("tenant", "model_name")
        .agg(latest_run.alias("newest"), F.count("*").alias("deployments"))
        .select("*", "newest.*")
        .select(
            "tenant",
            "model_name",
            "run_id",
            "started_at",
            "model_auc",
            served_model,
            "deployments",
        )
    )


def get_run_metrics_history(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Add each run's latest experiment metrics and its `auc_rank` within its tenant and model."""
    object_key = F.col("object_key")
    run_folders = F.regexp_extract_all(
        object_key, F.lit(f"/{RUN_FOLDER_PREFIX}([^/]*)(?=/)")
    )
    metrics = parse_metric_files(
        files.filter(
            object_key.startswith(f"{EXPERIMENT_FOLDER}/")
            & object_key.endswith(f"/{METRICS_FILE}")
        )
    ).withColumn("run_folder", F.explode(run_folders))
    # The equality makes this an equi-join; the second predicate handles run ids that contain a slash.
    join_condition = (
        F.col("run_folder") == F.substring_index("run_id", "/", 1)
    ) & object_key.contains(F.format_string(f"/{RUN_FOLDER_PREFIX}%s/", "run_id"))
    latest_metrics = F.max_by(
        F.struct(*schema.SCORES), F.struct("written_at", "object_key")
    )
    rank = F.rank().over(
        Window.partitionBy("tenant", "model_name").orderBy(F.desc("roc_auc"))
    )
    return (
        runs.join(metrics, join_condition, "left")
        .groupBy(*runs.columns)
        .agg(*(latest_metrics[name].alias(name) for name in schema.SCORES))
        .withColumn("auc_rank", F.when(F.col("roc_auc").isNotNull(), rank))
    )
