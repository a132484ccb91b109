"""Bronze to silver: deduplicate and validate transactions, then add time parts and risk flags."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.operators.ingest import add_lineage_columns

REQUIRED_COLUMNS = ("transaction_id", "user_id", "amount", "timestamp")

# Silver-layer business rules. Both amount bounds are exclusive; days of the week start at Sunday = 1.
MIN_AMOUNT = 0
MAX_AMOUNT = 10_000
HIGH_VALUE_AMOUNT = 500
WEEKEND_DAYS = (1, 7)
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 23)
HOME_COUNTRY = "US"


def is_complete() -> Column:
    """Return a predicate that checks all required columns are non-null; a NaN amount counts as missing."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
        + " AND NOT isnan(amount)"
    )


def is_valid() -> Column:
    """Return a predicate for rows that pass `drop_incomplete` and `filter_amount`; it never evaluates to null."""
    return is_complete() & _amount_within(MIN_AMOUNT, MAX_AMOUNT)


def _amount_within(lower_bound: float, upper_bound: float) -> Column:
    amount = F.col("amount")
    return (amount > lower_bound) & (amount < upper_bound)


def dedup_transactions(
    bronze: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the most recently ingested row.

    Spark also applies the one-row limit before the shuffle, so a heavily duplicated key shuffles one row
    per task. Pass `tie_break` columns if rows with the same ingestion time can differ; the trade-off is
    that those columns can no longer be pruned from the scan.
    """
    dedup_window = Window.partitionBy(*keys).orderBy(
        F.desc("ingestion_ts"), *map(F.desc, tie_break)
    )
    return (
        bronze.withColumn("_age", F.row_number().over(dedup_window))
        .filter("_age = 1")
        .drop("_age")
    )


def drop_incomplete(
    rows: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return rows.dropna(subset=list(columns))


def filter_amount(
    rows: DataFrame, lower_bound: float = MIN_AMOUNT, upper_bound: float = MAX_AMOUNT
) -> DataFrame:
    """Keep rows whose amount is strictly between the bounds."""
    return rows.filter(_amount_within(lower_bound, upper_bound))


def normalize_currency(rows: DataFrame) -> DataFrame:
    """Upper-case the currency code without trimming it or converting amounts."""
    return rows.withColumn("currency", F.upper("currency"))


def time_parts(rows: DataFrame) -> DataFrame:
    """Add `hour_of_day` and `day_of_week`, in UTC."""
    return rows.withColumns(
        {"hour_of_day": utc.hour("timestamp"), "day_of_week": utc.weekday("timestamp")}
    )


def _with_flag(rows: DataFrame, name: str, condition: Column) -> DataFrame:
    return rows.withColumn(name, condition.cast("int"))


def flag_weekend(rows: DataFrame) -> DataFrame:
    """Add `is_weekend`, derived from `day_of_week`."""
    return _with_flag(rows, "is_weekend", F.col("day_of_week").isin(*WEEKEND_DAYS))


def flag_night(rows: DataFrame) -> DataFrame:
    """Add `is_night`, derived from `hour_of_day`."""
    return _with_flag(rows, "is_night", F.col("hour_of_day").isin(*NIGHT_HOURS))


def flag_high_value(rows: DataFrame, threshold: float = HIGH_VALUE_AMOUNT) -> DataFrame:
    """Add `is_high_value` for amounts strictly above the threshold."""
    return _with_flag(rows, "is_high_value", F.col("amount") > threshold)


def flag_foreign(
    rows: DataFrame, home: str = HOME_COUNTRY, name: str = "is_foreign"
) -> DataFrame:
    """Flag transactions outside the `home` country; the flag is null when the country is null."""
    return _with_flag(rows, name, F.col("location_country") != home)


def standardize(rows: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Conform bronze rows to the silver schema without dropping any rows."""
    for transform in (
        normalize_currency,
        time_parts,
        flag_weekend,
        flag_night,
        flag_high_value,
    ):
        rows = transform(rows)
    return add_lineage_columns(rows, "silver", as_of=as_of).select(*schema.SILVER.names)


def get_latest_versions(bronze: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """Return the latest row for each non-null transaction ID, whether or not the row is valid."""
    return dedup_transactions(
        bronze.filter("transaction_id IS NOT NULL"), tie_break=tie_break
    )


def build_silver(
    bronze: DataFrame, as_of: datetime | None = None, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, validate and standardize bronze transactions.

    Deduplication intentionally runs before validation, so an invalid correction drops the payment
    instead of falling back to an older version.
    """
    return standardize(
        filter_amount(drop_incomplete(get_latest_versions(bronze, tie_break))), as_of
    )
