"""The audit trail of a daily run: five reports on its layers and its model, stored under the run id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_all
from txnrisk.operators.feature_checks import feature_summary
from txnrisk.operators.quality import (
    label_distribution,
    raw_quality_profile,
    segment_summary,
)
from txnrisk.plans.training import CLASS_REPORT
from txnrisk.schema import LABEL
from txnrisk.sources.layers import BRONZE, GOLD, SILVER, Lakehouse
from txnrisk.sources.run_store import report_table

_LAYER_REPORTS = {
    "label_distribution": (label_distribution, BRONZE),
    "raw_quality_profile": (raw_quality_profile, BRONZE),
    "segment_summary": (segment_summary, SILVER),
    "feature_summary": (feature_summary, GOLD),
}
_REPORT_KEYS = {
    "label_distribution": [LABEL],
    "raw_quality_profile": [],
    "segment_summary": [LABEL, "is_night", "is_weekend"],
    "feature_summary": [LABEL],
    CLASS_REPORT: ["report_row"],
}
_MODEL_MEASURES = ("precision", "recall", "f1")


def store_layer_reports(lakehouse: Lakehouse, run_id: str) -> None:
    """Compute the layer reports and write them under `run_id`. The training job writes the model report."""
    for name, (build_report, layer) in _LAYER_REPORTS.items():
        report_table(lakehouse.spark, lakehouse.root, run_id, name).replace(
            build_report(lakehouse.read(layer))
        )


def read_run_reports(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Return a run's five reports in long format, keyed by `report`, `row_key` and `measure`, for comparing runs.

    Model-dependent measures are in `model_value`, all others in `data_value`. Timestamps are epoch seconds.
    """

    def unpivot_report(name: str) -> DataFrame:
        report = report_table(spark, root, run_id, name).read()
        row_key = F.concat_ws(
            "|",
            *(
                F.coalesce(F.col(key).cast("string"), F.lit("null"))
                for key in _REPORT_KEYS[name]
            )
        )
        measures = [
            F.col(column).cast("double")
            for column in report.columns
            if column not in _REPORT_KEYS[name]
        ]
        wide_df = report.select(
            F.lit(name).alias("report"), row_key.alias("row_key"), *measures
        )
        return wide_df.unpivot(["report", "row_key"], None, "measure", "value")

    is_model_measure = F.col("measure").isin(*_MODEL_MEASURES)
    value = F.col("value")
    value_columns = {
        "data_value": F.when(~is_model_measure, value),
        "model_value": F.when(is_model_measure, value),
    }
    return (
        union_all(map(unpivot_report, _REPORT_KEYS))
        .withColumns(value_columns)
        .drop("value")
    )
