"""Daily pipeline: refresh the layers, train, report, and deploy the new model only if it passes the quality gate."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_all
from txnrisk.learning.classifier import Settings, score_transactions
from txnrisk.learning.gate import DEPLOY, MIN_AUC
from txnrisk.learning.registry import ModelRegistry
from txnrisk.operators.quality import table_counts
from txnrisk.plans import layers
from txnrisk.plans.deployment import ServingTable, gate_runs
from txnrisk.plans.publishing import publish
from txnrisk.plans.reports import store_layer_reports
from txnrisk.plans.training import Run, train_and_evaluate
from txnrisk.sources import files, run_store
from txnrisk.sources.export import EXPORT_FILES, load_training_set
from txnrisk.sources.inputs import read_delivery
from txnrisk.sources.layers import BRONZE, GOLD, LAYERS, SILVER, Lakehouse

log = logging.getLogger(__name__)

EXPORT = "export"

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed step and the delay between attempts, in seconds."""

    times: int = 1
    delay: float = 300.0

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run `step` with retries and return its result. The final failure propagates, stopping downstream steps."""
        for _ in range(self.times):
            try:
                return step()
            except Exception:
                log.exception(
                    "Step %s failed and is tried again in %.0f s", name, self.delay
                )
                time.sleep(self.delay)
        return step()


class RefreshJournal:
    """Tracks which outputs of a run are complete and which attempt wrote them.

    An empty marker file is written next to each output once its data is complete. Overwriting the
    output discards the marker, so a partial write or another run's output is never treated as
    complete.
    """

    def __init__(self, lakehouse: Lakehouse, run_id: str):
        self._house = lakehouse
        self._spark = lakehouse.spark
        self._attempts = f"{lakehouse.root}/attempts/{files.path_segment(run_id)}"
        self._record = f"_FINISHED_{files.path_segment(run_id)}@"

    @property
    def outputs(self) -> dict[str, str]:
        """The current output directory of each step."""
        lakehouse = self._house
        folders = {
            layer.name: lakehouse.current_folder(layer) or lakehouse.location(layer)
            for layer in LAYERS
        }
        return folders | {EXPORT: lakehouse.export_folder}

    def finished(self) -> dict[str, int]:
        """Map completed steps to attempt numbers, stopping at the first output missing or older than its input."""
        attempts: dict[str, int] = {}
        for step, folder in self.outputs.items():
            markers = [
                name
                for name in files.children(self._spark, folder)
                if name.startswith(self._record)
            ]
            attempt = max(
                (int(name.removeprefix(self._record)) for name in markers), default=0
            )
            if attempt < max(attempts.values(), default=1):
                break
            attempts[step] = attempt
        return attempts

    def begin_attempt(self) -> int:
        """Record a new attempt for the run and return its number."""
        attempt = len(files.children(self._spark, self._attempts)) + 1
        files.write_text(self._spark, f"{self._attempts}/{attempt}", "")
        return attempt

    def finish(self, step: str, attempt: int) -> None:
        """Write the completion marker for a step's output."""
        files.write_text(
            self._spark, f"{self.outputs[step]}/{self._record}{attempt}", ""
        )


def refresh_layers(
    lakehouse: Lakehouse,
    raw_batch: DataFrame,
    source: str,
    run_id: str,
    export_files: int | None = EXPORT_FILES,
    retry: Retry = Retry(),
    stop_after: str = EXPORT,
) -> dict[str, int]:
    """Rebuild bronze, silver, gold and the export, resuming a run from its first incomplete step.

    Returns the attempt number for each completed step.
    """
    steps = {
        BRONZE.name: lambda: layers.build_bronze(lakehouse, raw_batch, source),
        SILVER.name: lambda: layers.refresh_silver(lakehouse),
        GOLD.name: lambda: layers.refresh_gold(lakehouse),
        EXPORT: lambda: layers.export_gold(lakehouse, export_files),
    }
    journal = RefreshJournal(lakehouse, run_id)
    step_names = list(steps)
    pending = step_names[len(journal.finished()) : step_names.index(stop_after) + 1]
    if pending:
        attempt = journal.begin_attempt()
        for name in pending:
            retry.run(name, steps[name])
            journal.finish(name, attempt)
    return journal.finished()


def refresh_report(lakehouse: Lakehouse, attempts: dict[str, int]) -> DataFrame:
    """Return the row, fraud and column counts of each completed output, with the attempt that wrote it."""
    tables = {layer.name: layer for layer in LAYERS}

    def summarize_output(step: str) -> DataFrame:
        rows = (
            lakehouse.read(tables[step])
            if step in tables
            else load_training_set(lakehouse.spark, lakehouse.export_folder)
        )
        return table_counts(rows).select(
            F.lit(step).alias("layer"), "*", F.lit(attempts[step]).alias("attempt")
        )

    return union_all(map(summarize_output, attempts))


def gate_stored_run(
    spark: SparkSession, root: str, run_id: str, min_auc: float = MIN_AUC
) -> DataFrame:
    """Apply the quality gate to a stored run's metrics file, write the result under `root` and return it."""
    run = run_store.read_run_record(spark, root, run_id)
    metric_file = run_store.read_metric_file(
        spark, root, run.first().factory_metrics_path
    )
    return gate_runs(
        run, metric_file, f"{root}/verdicts/{files.path_segment(run_id)}", min_auc
    )


def deploy_served_model(
    lakehouse: Lakehouse, tenant: str, model_name: str
) -> DataFrame:
    """Deploy the model referenced by the serving table and return its scores for the gold table.

    Overwrites the previous model's scores and the tree table used by the streaming jobs.
    """
    spark, root = lakehouse.spark, lakehouse.root
    entry = (
        ServingTable(spark, root)
        .read()
        .filter((F.col("tenant") == tenant) & (F.col("model_name") == model_name))
    )
    run_id = entry.first().run_id
    version = run_store.read_run_record(spark, root, run_id).first().model_version
    registry = ModelRegistry(spark, root, tenant, model_name)
    folder = (
        f"{root}/served/{files.path_segment(tenant)}/{files.path_segment(model_name)}"
    )
    publish(registry.trees(version), f"{folder}/trees")
    scored = score_transactions(registry.load(version), lakehouse.read(GOLD))
    lineage_columns = (
        F.lit(run_id).alias("run_id"),
        F.lit(version).alias("model_version"),
    )
    return publish(
        scored.select("transaction_id", *lineage_columns, "probability", "prediction"),
        f"{folder}/scores",
    )


def run_pipeline(
    spark: SparkSession,
    source: str,
    root: str,
    run: Run,
    settings: Settings = Settings(),
    min_auc: float = MIN_AUC,
    export_files: int | None = EXPORT_FILES,
    retry: Retry = Retry(),
    schema_prefix: str = "",
) -> DataFrame:
    """Run the daily pipeline on the Parquet input at `source`, writing all outputs under `root`.

    Returns one row with the layer and train/test row counts, the quality gate result and the number of rows scored.
    """
    lakehouse = Lakehouse(spark, root, schema_prefix)
    refresh_layers(
        lakehouse, *read_delivery(spark, source), run.run_id, export_files, retry
    )
    training = retry.run(
        "train",
        lambda: train_and_evaluate(
            spark, lakehouse.export_folder, lakehouse.root, run, settings
        ),
    )
    retry.run("report", lambda: store_layer_reports(lakehouse, run.run_id))
    gate_results = retry.run(
        "gate", lambda: gate_stored_run(spark, lakehouse.root, run.run_id, min_auc)
    )
    gate_result, scored_rows = gate_results.first(), 0
    log.info(
        "Run %s has ROC AUC %.4f: %s",
        run.run_id,
        gate_result.model_auc,
        gate_result.decision,
    )
    if gate_result.decision == DEPLOY:
        retry.run(
            "deploy", lambda: ServingTable(spark, lakehouse.root).deploy(gate_results)
        )
        scored_rows = retry.run(
            "score",
            lambda: deploy_served_model(lakehouse, run.tenant, run.model_name).count(),
        )
    return training.select(
        *(
            lakehouse.read(layer).agg(F.count("*")).scalar().alias(f"{layer.name}_rows")
            for layer in LAYERS
        ),
        "train_rows",
        "test_rows",
        F.lit(gate_result.model_auc).alias("roc_auc"),
        F.lit(gate_result.decision).alias("decision"),
        F.lit(scored_rows).cast("long").alias("scored_rows"),
    )
