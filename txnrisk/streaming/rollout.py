"""A scoring endpoint that keeps serving requests while new models are validated and deployed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.learning.forest import Models
from txnrisk.learning.gate import DEPLOY, MIN_AUC, apply_quality_gate
from txnrisk.schema import LONG, TIMESTAMP, struct
from txnrisk.sources import run_store
from txnrisk.sources.commits import MergeTable
from txnrisk.streaming.monitors import EndpointStream

# A training run and its candidate model, eligible for deployment from the run's start time.
RELEASE = struct(schema.RUN, model_id=LONG)


class ServingLog:
    """Deployment history of models and their effective timestamps. The initial model has a null `served_from`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        log_schema = struct(served_from=TIMESTAMP, model_id=LONG)
        self.entries = MergeTable(
            spark, f"{root}/serving_log", log_schema, ["served_from"]
        )

    def begin_with(self, model_id: int) -> None:
        """Set the initial model, which is served until a release passes the quality gate."""
        self.entries.merge(
            self._spark.sql(
                f"SELECT timestamp(NULL) AS served_from, {model_id}L AS model_id"
            ),
            "first",
        )

    def release(
        self, run_id: str, releases_df: DataFrame, min_auc: float = MIN_AUC
    ) -> None:
        """Deploy a run's model if its stored metrics pass the quality gate. Missing metrics fail the gate."""
        release_df = releases_df.filter(F.col("run_id") == run_id)
        [metrics_key] = release_df.select(run_store.factory_metrics_key()).first()
        metrics_df = run_store.read_metric_file(self._spark, self._root, metrics_key)
        if (
            apply_quality_gate(release_df, metrics_df, min_auc).first().decision
            == DEPLOY
        ):
            self.entries.merge(
                release_df.withColumnRenamed("started_at", "served_from"),
                f"run-{run_id}",
            )

    def assign(self, requests_df: DataFrame) -> DataFrame:
        """Set each request's `model_id` to the model deployed as of its `received_at`."""
        entries = (
            self.entries.read()
            .agg(F.collect_list(F.struct("served_from", "model_id")))
            .scalar()
        )
        deployed = F.expr(
            "filter(_entries, entry -> entry.served_from IS NULL OR entry.served_from <= received_at)"
        )
        with_entries_df = requests_df.withColumn("_entries", entries)
        return with_entries_df.withColumn(
            "model_id", F.array_max(deployed)["model_id"]
        ).drop("_entries")


class RolloutStream(EndpointStream):
    """Scores each request exactly once with the model deployed when it was received, ignoring the requested model.

    `releases` is the deployment schedule, with one `RELEASE` row per run. Releases due by a batch's latest event time
    go through the quality gate before it is scored, so responses do not depend on batch boundaries or restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        models: Models,
        serving_log: ServingLog,
        releases: DataFrame,
    ):
        super().__init__(spark, root, models)
        self.serving = serving_log
        self.releases = releases
        self._gated: set[str] = set()

    def process(self, batch_df: DataFrame, label: str) -> None:
        max_event_time = batch_df.agg(F.unix_micros(F.max("received_at"))).first()[0]
        due_df = self.releases.filter(
            F.unix_micros("started_at") <= max_event_time
        ).orderBy("started_at", "run_id")
        for release in due_df.select("run_id").collect():
            if release.run_id not in self._gated:
                self.serving.release(release.run_id, self.releases)
                self._gated.add(release.run_id)
        super().process(self.serving.assign(batch_df), label)

    def result(self) -> DataFrame:
        return self.replies.read().withColumnRenamed("model_id", "served_model_id")
