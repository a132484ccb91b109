"""Full refreshes of the bronze, silver and gold tables and of the training export.

Each job reads the stored output of the previous job. Output counts are collected with an `Observation`
during the write, so they need no extra scan.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import money
from txnrisk.operators import quality
from txnrisk.operators.cleaning import build_silver
from txnrisk.operators.features import build_gold
from txnrisk.operators.ingest import ingest_transactions
from txnrisk.sources.export import EXPORT_FILES, export_parquet, load_training_set
from txnrisk.sources.layers import BRONZE, GOLD, SILVER, Lakehouse, Layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerReport:
    """Row counts for a layer refresh. Null counts cover the critical columns and never fail the job."""

    table: str
    rows_read: int
    rows_written: int
    fraud_rows: int
    null_counts: dict[str, int]


def _overwrite_layer(
    lakehouse: Lakehouse, layer: Layer, rows: DataFrame, source: DataFrame | None = None
) -> LayerReport:
    observation = Observation()
    count_exprs = (
        F.count("*").alias("rows"),
        quality.fraud_count(),
        *quality.null_counts(),
    )
    lakehouse.replace(layer, rows.observe(observation, *count_exprs))
    counts = observation.get
    report = LayerReport(
        table=lakehouse.table_name(layer),
        rows_read=counts["rows"] if source is None else source.count(),
        rows_written=counts["rows"],
        fraud_rows=counts["fraud_count"],
        null_counts={name: counts[name] for name in quality.CRITICAL_COLUMNS},
    )
    log.info("%s", report)
    return report


def build_bronze(lakehouse: Lakehouse, delivery: DataFrame, source: str) -> LayerReport:
    """Overwrite the bronze table with a single delivery."""
    return _overwrite_layer(lakehouse, BRONZE, ingest_transactions(delivery, source))


def refresh_silver(lakehouse: Lakehouse) -> LayerReport:
    """Rebuild the silver table from bronze, breaking ties on ingestion timestamp deterministically."""
    bronze = lakehouse.read(BRONZE)
    return _overwrite_layer(
        lakehouse,
        SILVER,
        build_silver(bronze, tie_break=schema.PAYMENT.names[1:]),
        bronze,
    )


def refresh_gold(lakehouse: Lakehouse) -> LayerReport:
    """Rebuild the gold table from silver."""
    silver = lakehouse.read(SILVER)
    return _overwrite_layer(lakehouse, GOLD, build_gold(silver), silver)


def export_gold(lakehouse: Lakehouse, files: int | None = EXPORT_FILES) -> None:
    """Overwrite the export folder with the gold table, in at most `files` Parquet files."""
    export_parquet(lakehouse.read(GOLD), lakehouse.export_folder, files)


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of an export folder, with two control totals to reconcile against the gold table."""
    exported = load_training_set(spark, folder)
    return quality.table_counts(
        exported,
        money.sum_amount_where().alias("amount_sum"),
        F.coalesce(F.sum("txn_count_7d"), F.lit(0)).alias("txn_count_7d_sum"),
        F.lit(len(exported.inputFiles())).alias("file_count"),
    )
