"""The training job: split, fit, evaluate, and store the model with its settings and metrics."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.learning import metrics, sampling
from txnrisk.learning.classifier import (
    Classifier,
    Settings,
    score_transactions,
    top_features,
    train_classifier,
    training_matrix,
)
from txnrisk.learning.registry import ModelRegistry
from txnrisk.sources import run_store
from txnrisk.sources.export import load_training_set
from txnrisk.sources.scratch import materialized

log = logging.getLogger(__name__)

CLASS_REPORT = "classification_report"


@dataclass(frozen=True)
class Run:
    """Identifiers and metadata under which a training run's model, settings and metrics are stored."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    tenant: str = "default"
    model_name: str = "card_risk"
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.run_id and self.tenant and self.model_name):
            raise ValueError("A run needs an id, a tenant and a model name")

    def columns(self) -> list[Column]:
        """Return the run metadata as literal columns."""
        return [F.lit(getattr(self, name)).alias(name) for name in schema.RUN.names]


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier and the train/test split that supplied its training set."""

    classifier: Classifier
    split: DataFrame

    def side(self, name: str) -> DataFrame:
        """Return the 'train' or 'test' subset of the split."""
        return self.split.filter(F.col("split") == name)


def fit_on_split(gold: DataFrame, settings: Settings = Settings()) -> FitResult:
    """Split the labelled rows of a materialized feature table and fit the classifier on the training set."""
    matrix = training_matrix(gold, settings.fraud_weight)
    split = sampling.stratified_split(matrix, settings.test_size, settings.seed)
    return FitResult(
        train_classifier(split.filter(F.col("split") == sampling.TRAIN), settings),
        split,
    )


def train_and_evaluate(
    spark: SparkSession,
    export_folder: str,
    root: str,
    run: Run,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on an export folder, write the results under `root`, and return the stored split sizes and metrics.

    The run record is written last as a completion marker. A completed run is never retrained, so
    its id always refers to the same model and metrics.
    """
    run_records = run_store.run_records_table(spark, root)
    if run_records.has(run.run_id):
        log.info("Run %s is trained already", run.run_id)
    else:
        fit = fit_on_split(load_training_set(spark, export_folder), settings)
        test_df = fit.side(sampling.TEST)
        version = ModelRegistry(spark, root, run.tenant, run.model_name).register(
            fit.classifier, test_df
        )
        scores = score_transactions(fit.classifier, test_df).selectExpr(
            schema.LABEL, "probability AS score"
        )
        with materialized(scores, "scores") as predictions:
            run_store.write_run_metrics(
                metrics.evaluate_scores(predictions).select(*run.columns(), "*"), root
            )
            run_store.report_table(spark, root, run.run_id, CLASS_REPORT).replace(
                metrics.classification_report(predictions)
            )
        run_records.merge(_run_record(fit, run, settings, version), label=run.run_id)
        log.info(
            "Run %s stored version %d of %s for %s",
            run.run_id,
            version,
            run.model_name,
            run.tenant,
        )
    return (
        run_store.read_run_record(spark, root, run.run_id)
        .join(
            run_store.read_run_metrics(spark, root), ["run_id", "tenant", "model_name"]
        )
        .select(
            "train_rows",
            "test_rows",
            "n_features",
            "fraud_rate_train",
            *schema.METRICS.names
        )
    )


def publish_run_metrics(
    predictions: DataFrame, runs: DataFrame, root: str
) -> DataFrame:
    """Evaluate the predictions of each known run, store its metrics, and return all stored records."""
    run_store.write_run_metrics(
        metrics.evaluate_scores(predictions, ["run_id"]).join(runs, "run_id"), root
    )
    return run_store.read_run_metrics(predictions.sparkSession, root)


def _run_record(
    fit: FitResult, run: Run, settings: Settings, version: int
) -> DataFrame:
    importances = (
        F.struct(F.lit(name), F.lit(importance))
        for name, importance in top_features(fit.classifier)
    )
    metadata = {
        "max_depth": settings.max_depth,
        "n_estimators": settings.n_trees,
        "learning_rate": settings.learning_rate,
        "scale_pos_weight": settings.fraud_weight,
        "subsample": settings.subsample,
        "colsample": settings.colsample,
        "seed": settings.seed,
        "top_features": F.array(*importances),
        "model_version": version,
        "tags": F.map_from_arrays(
            F.lit(list(run.tags)), F.lit(list(run.tags.values()))
        ),
    }
    columns = (
        F.lit(value).cast(run_store.RUN_RECORD_SCHEMA[name].dataType).alias(name)
        for name, value in metadata.items()
    )
    summary = sampling.summarize_split(
        fit.split, fit.classifier.features, settings.test_size
    )
    return summary.select("*", *run.columns(), *columns).withColumns(
        run_store.metrics_path_columns()
    )
