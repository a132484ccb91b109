"""Data quality checks for the bronze and silver layers. They report issues but never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import money, utc
from txnrisk.functions.numeric import finite_or_null
from txnrisk.operators.cleaning import (
    HOME_COUNTRY,
    REQUIRED_COLUMNS,
    flag_foreign,
    is_complete,
    is_valid,
)
from txnrisk.operators.skew import find_hot_keys
from txnrisk.schema import LABEL
from txnrisk.sources.scratch import materialize

CRITICAL_COLUMNS = (*REQUIRED_COLUMNS, LABEL)


def fraud_count() -> Column:
    """Return an aggregate expression that counts rows labelled as fraud."""
    return F.count_if(F.col(LABEL) == 1).alias("fraud_count")


def null_counts(columns: Sequence[str] = CRITICAL_COLUMNS) -> list[Column]:
    """Return a null count aggregate for each column, aliased to the column name."""
    return [F.count_if(F.col(name).isNull()).alias(name) for name in columns]


def table_counts(rows: DataFrame, *more: Column) -> DataFrame:
    """Return one row with `row_count`, `fraud_count`, `column_count` and any extra aggregates in `more`."""
    column_count = F.lit(len(rows.columns)).alias("column_count")
    return rows.agg(F.count("*").alias("row_count"), fraud_count(), column_count, *more)


def label_distribution(rows: DataFrame) -> DataFrame:
    """Count rows per label, with null labels as a separate group."""
    return rows.groupBy(LABEL).count()


def raw_quality_profile(bronze: DataFrame) -> DataFrame:
    """Return one row with transaction and fraud counts, fraud percentage, mean finite amount and time range."""
    return bronze.agg(
        F.count("*").alias("total_transactions"),
        fraud_count(),
        F.round(F.try_divide(fraud_count() * 100, F.count("*")), 2).alias("fraud_pct"),
        F.round(F.avg(finite_or_null(F.col("amount"))), 2).alias("avg_amount"),
        *_time_span(),
    )


def source_profile(bronze: DataFrame) -> DataFrame:
    """Return the row, distinct transaction and fraud counts and the time range per ingestion source."""
    return bronze.groupBy("ingestion_source").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("transaction_ids"),
        fraud_count(),
        *_time_span(),
    )


def _time_span() -> list[Column]:
    return [
        F.min("timestamp").alias("earliest_txn"),
        F.max("timestamp").alias("latest_txn"),
    ]


def null_audit(rows: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Count nulls in a single scan and return one row per column; `passed` is true if `null_count` is 0."""
    counts = rows.agg(*null_counts(columns)).unpivot(
        [], list(columns), "column_name", "null_count"
    )
    return counts.withColumn("passed", F.col("null_count") == 0)


def segment_summary(silver: DataFrame) -> DataFrame:
    """Return the row count and mean amount, grouped and sorted by label, night flag and weekend flag."""
    segment_keys = [LABEL, "is_night", "is_weekend"]
    mean_amount = F.round(money.avg_amount(), 2).alias("avg_amount")
    return (
        silver.groupBy(*segment_keys)
        .agg(F.count("*").alias("count"), mean_amount)
        .orderBy(*segment_keys)
    )


def foreign_flag_audit(
    silver: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Count rows per country whose source `is_foreign` flag is null or inconsistent with the country."""
    return (
        flag_foreign(silver, home_country, name="derived_is_foreign")
        .groupBy("location_country", "derived_is_foreign")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("is_foreign").isNull()).alias("missing_flags"),
            F.count_if(F.col("is_foreign") != F.col("derived_is_foreign")).alias(
                "mismatches"
            ),
        )
    )


def cleaning_rejects(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows rejected by cleaning, each with the first matching `reason`.

    `bronze` must be a Parquet scan: exact duplicates are distinguished by file path and row index,
    which avoids shuffling all duplicates of an id to a single task.
    """
    file_metadata = bronze.metadataColumn("_metadata")
    rows = bronze.withColumn(
        "_copy",
        F.struct(
            "ingestion_ts",
            F.xxhash64(file_metadata["file_path"]).alias("file"),
            file_metadata["row_index"],
        ),
    )
    duplicate_ids = materialize(
        rows.groupBy("transaction_id")
        .agg(F.count("*").alias("_copies"), F.max("_copy").alias("_survivor"))
        .filter("_copies > 1"),
        "repeated-ids",
    )
    hot_ids = find_hot_keys(duplicate_ids, "transaction_id", weight=F.col("_copies"))
    reason = (
        F.when(F.isnull("transaction_id"), "missing_id")
        .when(F.col("ingestion_ts") < F.col("_survivor.ingestion_ts"), "superseded")
        .when(F.col("_copy") != F.col("_survivor"), "repeat")
        .when(~is_complete(), "incomplete")
        .when(~is_valid(), "amount_out_of_range")
    )
    classified = hot_ids.join(rows, duplicate_ids, spread_by="_copy").select(
        *bronze.columns, reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull())


def redelivery_conflicts(bronze: DataFrame) -> DataFrame:
    """Find transactions with differing versions, flagging label conflicts and valid rows superseded by invalid ones."""
    versions = (
        bronze.filter(F.col("transaction_id").isNotNull())
        .groupBy(*schema.PAYMENT.names)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingestion_ts").alias("first"),
            F.max("ingestion_ts").alias("last"),
        )
    )
    last_valid_ts = F.max(F.when(is_valid(), F.col("last")))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
            F.coalesce(F.min(LABEL) < F.max(LABEL), F.lit(False)).alias(
                "label_conflict"
            ),
            F.coalesce(last_valid_ts < F.max("last"), F.lit(False)).alias(
                "hides_valid_row"
            ),
        )
        .filter("versions > 1")
    )


def daily_load_profile(bronze: DataFrame, late_threshold: int = utc.DAY) -> DataFrame:
    """Count total, invalid, redelivered and late-arriving rows per load date and source.

    A row is late if its ingestion lag exceeds `late_threshold` seconds. To avoid a self-join, redeliveries
    are computed as the rows with a non-null id minus the rows in each id's first load.
    """
    load_keys = ["load_date", "ingestion_source"]
    rows = bronze.withColumn("load_date", utc.date("ingestion_ts"))
    lag = F.unix_seconds("ingestion_ts") - F.unix_seconds("timestamp")
    load_stats = rows.groupBy(*load_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid()).alias("invalid_rows"),
        F.count("transaction_id").alias("identified_rows"),
        F.count_if(lag > late_threshold).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )
    first_loads = (
        rows.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "ingestion_ts", *load_keys)
        .count()
        .withColumn(
            "delivery",
            F.rank().over(Window.partitionBy("transaction_id").orderBy("ingestion_ts")),
        )
        .filter("delivery = 1")
        .groupBy(*load_keys)
        .agg(F.sum("count").alias("first_rows"))
    )
    redelivered = F.col("identified_rows") - F.coalesce("first_rows", F.lit(0))
    return load_stats.join(first_loads, load_keys, "left").select(
        *load_keys,
        "row_count",
        "invalid_rows",
        redelivered.alias("redelivered_rows"),
        "late_rows",
        "max_lag_seconds",
    )


def label_maturity(bronze: DataFrame) -> DataFrame:
    """Count valid fraud transactions by payment month and label delay in whole days, with the cumulative share.

    Payments more recent than the delay at which older months plateau may still be mislabelled as
    legitimate and should be excluded from training.
    """
    is_fraud = F.col(LABEL) == 1
    delay = F.expr(
        f"greatest(unix_seconds(reported) - unix_seconds(paid), 0) div {utc.DAY}"
    )
    by_month = Window.partitionBy("month_start")
    fraud_sum = F.sum("fraud_count")
    return (
        bronze.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.max_by(
                F.when(is_fraud & is_valid(), F.col("timestamp")), "ingestion_ts"
            ).alias("paid"),
            F.min(F.when(is_fraud, F.col("ingestion_ts"))).alias("reported"),
        )
        .filter("paid IS NOT NULL")
        .groupBy(
            utc.month_start("paid").alias("month_start"), delay.alias("delay_days")
        )
        .agg(F.count("*").alias("fraud_count"))
        .withColumn(
            "known_share",
            fraud_sum.over(by_month.orderBy("delay_days")) / fraud_sum.over(by_month),
        )
    )


def hourly_quality(bronze: DataFrame) -> DataFrame:
    """Return total, fraud, unlabelled and invalid row counts and the mean valid amount per event-time hour."""
    return (
        bronze.filter(F.col("timestamp").isNotNull())
        .withColumn("amount", F.when(is_valid(), F.col("amount")))
        .groupBy(utc.hour_start("timestamp").alias("window_start"))
        .agg(
            F.count("*").alias("row_count"),
            fraud_count(),
            F.count_if(F.col(LABEL).isNull()).alias("unlabelled_rows"),
            F.count_if(F.col("amount").isNull()).alias("invalid_rows"),
            money.avg_amount().alias("avg_amount"),
        )
    )
