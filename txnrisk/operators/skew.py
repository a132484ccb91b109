"""Data skew handling: detect hot keys and distribute their rows across tasks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import shuffle_partitions

MIN_ROWS_SETTING = "spark.txnrisk.hotKey.minRows"
DEFAULT_MIN_ROWS = 50_000
MAX_LOOKUP_BYTES_SETTING = "spark.txnrisk.broadcastLookup.maxBytes"
DEFAULT_MAX_LOOKUP_BYTES = 256 * 2**20

_BITS_PER_LONG = 64
_BYTES_PER_HASH_ENTRY = 96
_LOOKUP_HEAP_FRACTION = 1 / 8

Transform = Callable[[DataFrame], DataFrame]
Measure = tuple[Callable[[Column | str], Column], Column | str]


@dataclass(frozen=True)
class HotKeys:
    """A column's hot keys, which may include null, and the number of salt buckets to use when joining them."""

    column: str
    values: tuple = ()
    parts: int = 1

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and never evaluates to null."""
        key = F.col(self.column)
        non_null = [value for value in self.values if value is not None]
        return (
            key.isNull() | key.isin(non_null)
            if None in self.values
            else key.isNotNull() & key.isin(non_null)
        )

    def route(self, rows: DataFrame, usual: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to rows with a hot key and `usual` to the rest, then union the results."""
        if not self.values:
            return usual(rows)
        is_hot = self.matches()
        return usual(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Column | str,
        how: str = "left",
        extra_join_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join a lookup table that has few rows per join key (`column` plus any `extra_join_keys`).

        Rows with a hot key are salted by a hash of `spread_by`, and their lookup rows are replicated for each salt.
        """
        if not self.values:
            return rows.join(lookup, [self.column, *extra_join_keys], how)
        num_salts = F.when(self.matches(), self.parts).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(
            replicated, [self.column, *extra_join_keys, "_salt"], how
        ).drop("_salt")


def _select_hot_keys(
    key_counts: DataFrame, columns: list[str], count_rows: Callable[[], int]
) -> list[HotKeys]:
    """Select each column's hot keys from `key_counts`, which has a `rows` count per column `position` and `key`."""
    spark = key_counts.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    max_keys = 2 * shuffle_partitions(spark)
    top_keys = (
        key_counts.filter(F.col("rows") > min_rows)
        .orderBy(F.desc("rows"), "key")
        .take(max_keys * len(columns))
    )
    threshold = max(min_rows, count_rows() / max_keys) if top_keys else min_rows
    results = []
    for position, column in enumerate(columns):
        hot = [
            row for row in top_keys if row.position == position and row.rows > threshold
        ]
        results.append(
            HotKeys(
                column,
                tuple(row.key for row in hot),
                math.ceil(hot[0].rows / threshold) if hot else 1,
            )
        )
    return results


def find_hot_keys_by_column(
    rows: DataFrame, columns: list[str], weight: Column | None = None
) -> list[HotKeys]:
    """Find the hot keys of several columns of the same type in a single pass over those columns.

    A key is hot if it would fill half of an average shuffle partition and also has more rows than
    `spark.txnrisk.hotKey.minRows`. A column therefore has at most two hot keys per shuffle
    partition, regardless of table size. `weight` supplies the row counts for pre-aggregated input.
    """
    weight = F.lit(1) if weight is None else weight
    keys = rows.select(
        F.posexplode(F.array(*columns)).alias("position", "key"), weight.alias("rows")
    )
    key_counts = keys.groupBy("position", "key").agg(F.sum("rows").alias("rows"))
    return _select_hot_keys(
        key_counts, columns, lambda: rows.agg(F.sum(weight)).first()[0]
    )


def hot_keys_from_profile(profile: DataFrame, column: str, count_col: str) -> HotKeys:
    """Find hot keys from precomputed counts (one row per key) without scanning the source table."""
    key_counts = profile.select(
        F.lit(0).alias("position"),
        F.col(column).alias("key"),
        F.col(count_col).alias("rows"),
    )
    return _select_hot_keys(
        key_counts, [column], lambda: profile.agg(F.sum(count_col)).first()[0]
    )[0]


def find_hot_keys(
    rows: DataFrame, column: str, weight: Column | None = None
) -> HotKeys:
    """Find the hot keys of one column. This triggers a Spark job, so `rows` should be cheap to recompute."""
    return find_hot_keys_by_column(rows, [column], weight)[0]


def fits_broadcast(lookup: DataFrame, key: str) -> bool:
    """Check whether a stored numeric lookup table with a string `key` can be broadcast to avoid shuffling wide rows.

    Its hash table must fit within both `spark.txnrisk.broadcastLookup.maxBytes` and an eighth of the smallest heap.
    Returns False if broadcast joins are disabled for the session.
    """
    spark = lookup.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not (context := spark.sparkContext._jsc.sc()).isLocal():
        heap_bytes = min(heap_bytes, context.executorMemory() * 2**20)
    max_bytes = int(
        spark.conf.get(MAX_LOOKUP_BYTES_SETTING, str(DEFAULT_MAX_LOOKUP_BYTES))
    )
    row_count, key_bytes = lookup.agg(F.count("*"), F.sum(F.octet_length(key))).first()
    estimated_bytes = row_count * (
        _BYTES_PER_HASH_ENTRY + 8 * len(lookup.columns)
    ) + 2 * (key_bytes or 0)
    return estimated_bytes <= min(max_bytes, heap_bytes * _LOOKUP_HEAP_FRACTION)


def _with_salt(rows: DataFrame, spread_by: str, num_salts: int) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def with_step_results(
    rows: DataFrame,
    group_keys: Sequence[str],
    spread_by: str,
    aggregates: Sequence[Column],
    transform: Transform,
) -> DataFrame:
    """Compute `aggregates` by `group_keys`, apply `transform`, and join the columns it adds back onto `rows`.

    Each group tracks its rows' salts in a bitmask and is replicated once per salt in use. A skewed group is
    therefore joined in up to 64 buckets, while a single-row group is not replicated.
    """
    num_salts = min(shuffle_partitions(rows.sparkSession), _BITS_PER_LONG)
    salted = _with_salt(rows, spread_by, num_salts)
    aggregated = salted.groupBy(*group_keys).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, int(_salt))) AS _salts")
    )
    results = transform(aggregated)
    added_columns = [name for name in results.columns if name not in aggregated.columns]
    used_salts = F.filter(
        F.lit(list(range(num_salts))), lambda salt: F.bit_get("_salts", salt) == 1
    )
    replicated = results.select(
        *group_keys, F.explode(used_salts).alias("_salt"), *added_columns
    )
    return (
        salted.drop(*added_columns)
        .join(replicated, [*group_keys, "_salt"])
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **measures: Measure
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without sending a group to a single task.

    A measure is `(F.sum, value)`, `(F.min, value)` or `(F.max, value)`. Each group is salted by a hash of
    `spread_by` into at most one bucket per shuffle partition, and only the partial aggregates are merged. No
    counting pass is needed, but `rows` is read twice. Rows with a null key are dropped.
    """
    salted = _with_salt(rows, spread_by, shuffle_partitions(rows.sparkSession))
    partials = salted.groupBy(key, "_salt").agg(
        *(agg(value).alias(name) for name, (agg, value) in measures.items())
    )
    group_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {name: agg(name).over(group_window) for name, (agg, _) in measures.items()}
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")
