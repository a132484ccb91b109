"""Data-quality reports on the transaction history, before and after cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.frames import union_all
from txnrisk.operators import quality
from txnrisk.operators.cleaning import REQUIRED_COLUMNS, get_latest_versions
from txnrisk.operators.features import build_gold
from txnrisk.plans.publishing import quarantine_rejects
from txnrisk.queries._shared import HISTORY_TABLE, silver, materialize_silver
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import create_scratch_dir


def _audit_by_layer(
    audit_fn: Callable[[DataFrame], DataFrame], **layers: DataFrame
) -> DataFrame:
    return union_all(
        audit_fn(df).select(F.lit(name).alias("layer"), "*")
        for name, df in layers.items()
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, fraud and column counts of each layer, as a quick check of what a refresh retained."""
    silver_df = materialize_silver(spark, data_dir, *schema.SILVER.names)
    layers = {
        "bronze": read_input(spark, data_dir, HISTORY_TABLE),
        "silver": silver_df,
        "gold": build_gold(silver_df),
    }
    return _audit_by_layer(quality.table_counts, **layers)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, including the voided and invalid ones excluded from silver."""
    return get_latest_versions(read_input(spark, data_dir, HISTORY_TABLE))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by fraud label."""
    return quality.label_distribution(read_input(spark, data_dir, HISTORY_TABLE))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of bronze: volume, fraud rate, mean amount and time range."""
    return quality.raw_quality_profile(read_input(spark, data_dir, HISTORY_TABLE))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the five critical columns of bronze and silver."""
    return _audit_by_layer(
        quality.null_audit,
        bronze=read_input(spark, data_dir, HISTORY_TABLE),
        silver=silver(spark, data_dir),
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean amount of silver transactions by label, night flag and weekend flag."""
    return quality.segment_summary(silver(spark, data_dir))


def foreign_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per country, the silver transactions whose foreign flag is missing or inconsistent with the country."""
    return quality.foreign_flag_audit(silver(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bronze rows with rejection reasons. Together with silver, they account for all of bronze."""
    rejects = quarantine_rejects(
        read_input(spark, data_dir, HISTORY_TABLE), create_scratch_dir(spark, "rejects")
    )
    return rejects.select(
        *REQUIRED_COLUMNS, "ingestion_ts", "ingestion_source", "reason"
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with conflicting versions, where the result depends on which one deduplication keeps."""
    return quality.redelivery_conflicts(read_input(spark, data_dir, HISTORY_TABLE))


def daily_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, invalid rows, redeliveries and lateness for each source."""
    return quality.daily_load_profile(read_input(spark, data_dir, HISTORY_TABLE))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud label delay in days, to identify payments that are too recent to train on."""
    return quality.label_maturity(read_input(spark, data_dir, HISTORY_TABLE))
