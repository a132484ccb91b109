"""Shared test helpers: row builders, brute-force reference implementations and assertions."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk import schema
from txnrisk.operators.cleaning import build_silver
from txnrisk.queries.sql import load_sql_statement
from txnrisk.sources.inputs import TABLES, input_path

BASE_TIMESTAMP = datetime(2025, 9, 1, tzinfo=UTC)
DAY = 86_400


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIMESTAMP` (a Monday at 00:00 UTC)."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_bronze_row(
    transaction_id: str | None,
    second: float | None = 0,
    loaded: float | None = None,
    **overrides,
) -> dict:
    """Build a synthetic bronze row from valid defaults and optional field overrides."""
    defaults = {
        "transaction_id": transaction_id,
        "user_id": "ann",
        "merchant_id": "kiosk",
        "amount": 10.0,
        "currency": "USD",
        "timestamp": None if second is None else timestamp_at(second),
        "merchant_category": "grocery",
        "location_country": "US",
        "is_foreign": 0,
        "device_type": "mobile",
        "ip_address": "192.0.2.1",
        "is_fraud": 0,
        "ingestion_ts": timestamp_at((second or 0) + 60 if loaded is None else loaded),
        "ingestion_source": "terminal",
    }
    return defaults | overrides


def make_raw_row(transaction_id: str, second: float = 0, **overrides) -> dict:
    """Build a valid raw feed row with a string timestamp and optional field overrides."""
    row = make_bronze_row(
        transaction_id,
        second,
        **{"timestamp": f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}"} | overrides,
    )
    return {name: row[name] for name in schema.RAW.names}


def create_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], table_schema: StructType = schema.BRONZE
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, table_schema), table_schema)


def create_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a small silver DataFrame from bronze rows, truncating its lineage."""
    return spark.createDataFrame(build_silver(create_df(spark, rows)).toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "transaction_id") -> dict[object, dict]:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(rows_by_key: dict[object, dict], column: str) -> dict:
    """Map each row's key to its value in `column`."""
    return {key: row[column] for key, row in rows_by_key.items()}


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_path(data_dir, table)}'"
            )
        return connection.sql(load_sql_statement(name)).to_arrow_table()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return (
        [str(value) for value in normalized if not isinstance(value, float)],
        [f"{value + 0.0:.6g}" for value in normalized if isinstance(value, float)],
    )


def assert_same_rows(
    actual: Sequence[dict], expected: Sequence[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that rows match in any order, with the same column order and floats equal within tolerance."""
    ignored_columns = set(ignore)
    actual, expected = (
        sorted(
            (
                {
                    name: value
                    for name, value in row.items()
                    if name not in ignored_columns
                }
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(got, wanted): {differences} in {expected_row}"


def compute_pairwise_auc(
    scores: Sequence[float], labels: Sequence[int]
) -> float | None:
    """Compute ROC AUC by comparing every fraudulent row with every legitimate row."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    outcomes = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((outcomes.mean() + 1) / 2) if outcomes.size else None


def compute_reference_log_odds(
    trees: Iterable[dict], features: Sequence[float]
) -> float:
    """Compute the log-odds for one row by traversing each stored tree from root to leaf."""
    margin = 0.0
    for tree in trees:
        node = 0
        while tree["left_child"][node] != -1:
            goes_left = (
                features[tree["split_feature"][node]] < tree["split_value"][node]
            )
            node = tree["left_child" if goes_left else "right_child"][node]
        margin += tree["node_value"][node]
    return margin
