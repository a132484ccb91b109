"""Apply the quality gate to training runs and maintain the model serving table."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.learning.gate import (
    DEPLOY,
    MIN_AUC,
    apply_quality_gate,
    get_serving_entries,
)
from txnrisk.plans.publishing import publish
from txnrisk.sources.commits import MergeTable

log = logging.getLogger(__name__)

_ENDPOINT_KEYS = ("tenant", "model_name")
_PASSED_RUN_SCHEMA = schema.struct(
    schema.select_fields(schema.RUN, *_ENDPOINT_KEYS),
    schema.RUN,
    model_auc=schema.DOUBLE,
)
_SERVING_ENTRY_SCHEMA = schema.struct(
    _PASSED_RUN_SCHEMA, served_model=schema.STRING, deployments=schema.LONG
)


def gate_runs(
    runs: DataFrame,
    metric_files: DataFrame,
    report_path: str,
    threshold: float = MIN_AUC,
) -> DataFrame:
    """Write and return each run's quality gate result; `readable` indicates whether its metrics could be read."""
    gate_results = publish(
        apply_quality_gate(runs.select(*schema.RUN.names), metric_files, threshold),
        report_path,
    )
    if unreadable_count := gate_results.filter("NOT readable").count():
        log.warning(
            "The metrics of %d runs could not be read; they are listed in %s",
            unreadable_count,
            report_path,
        )
    return gate_results


class ServingTable:
    """Tracks the training run currently served for each tenant and model."""

    def __init__(self, spark: SparkSession, root: str):
        self._passed_runs = MergeTable(
            spark, f"{root}/passed_runs", _PASSED_RUN_SCHEMA, ["run_id"]
        )
        self._entries = MergeTable(
            spark, f"{root}/serving", _SERVING_ENTRY_SCHEMA, _ENDPOINT_KEYS
        )

    def deploy(self, gate_results: DataFrame) -> None:
        """Upsert serving entries for the runs that passed the quality gate, leaving other entries unchanged.

        Passed runs are stored by run id, so this is idempotent and runs can be applied in any order.
        """
        passed = gate_results.filter(F.col("decision") == DEPLOY)
        commit_id = uuid.uuid4().hex
        self._passed_runs.merge(passed, commit_id)
        candidates = self._passed_runs.read().join(
            passed.select(*_ENDPOINT_KEYS).distinct(), list(_ENDPOINT_KEYS), "left_semi"
        )
        self._entries.merge(get_serving_entries(candidates), commit_id)

    def read(self) -> DataFrame:
        """Return one row per tenant and model with a run that passed the quality gate."""
        return self._entries.read()
