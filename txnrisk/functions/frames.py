"""Generic DataFrame utilities with no payment-specific logic."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

_MAX_RANGES = 48
_SUFFIX_TRIM_LENGTHS = (0, 2, 3, 4, 5, 6, 8)
# One 64-bit word per key keeps the bitmap's false positive rate under 2% at this limit.
_MOST_BROADCAST_KEYS = 2**20


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are pruned from the plan."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT cast(NULL AS {columns.simpleString()}) AS blank) WHERE false"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def _compute_key_ranges(keys_df: DataFrame, column: str) -> tuple[int, list[tuple]]:
    """Return the row count and up to roughly `_MAX_RANGES` inclusive ranges covering the values of `column`.

    Values are grouped by prefix, trimming the fewest trailing characters or digits needed to meet the limit.
    """
    key = F.col(column)
    data_type = keys_df.schema[column].dataType
    key_string = (
        F.unix_seconds(key) if isinstance(data_type, TimestampType) else key
    ).cast("string")
    prefixes = [
        F.left(key_string, F.length(key_string) - trim_length)
        for trim_length in _SUFFIX_TRIM_LENGTHS
    ]
    row_count, *cardinalities = keys_df.agg(
        F.count("*"), *(F.approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    prefix = next(
        (
            prefix
            for prefix, cardinality in zip(prefixes, cardinalities)
            if cardinality <= _MAX_RANGES
        ),
        F.lit(""),
    )
    bounds_df = (
        keys_df.filter(key.isNotNull())
        .groupBy(prefix)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    return row_count, [
        (row["low"], row["high"]) for row in bounds_df.toArrow().to_pylist()
    ]


def _in_ranges(value: Column, ranges: Sequence[tuple]) -> Column:
    """Build a binary search predicate that checks whether `value` is in any of the sorted, inclusive ranges."""
    if len(ranges) < 3:
        return any_of([value.between(low, high) for low, high in ranges])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (value <= max(high for _, high in lower)) & _in_ranges(value, lower)
    return in_lower | ((value >= upper[0][0]) & _in_ranges(value, upper))


def _filter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter `rows` on `columns` using a broadcast bitmap of key hashes. False positives are possible."""
    hash_sql = f"xxhash64({', '.join(columns)})"
    word_index = F.expr(f"pmod({hash_sql} >> 6, {_MOST_BROADCAST_KEYS})")
    mask_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    is_bit_set = (word_index == F.col("_word")) & F.expr(f"_bits & {mask_sql} != 0")
    return rows.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows that match `keys_df` on `columns`, without shuffling `rows`.

    Use this before an exact join to avoid scanning and shuffling a large table for a small batch. Key ranges
    on the first column are pushed down to the scan, which enables data skipping if the table is sorted by
    that column. The keys are also broadcast as a bitmap filter, unless there are more than
    `_MOST_BROADCAST_KEYS`, in which case only the range filter is applied.
    """
    leading_key = F.col(columns[0])
    key_count, ranges = _compute_key_ranges(keys_df, columns[0])
    in_range_df = rows.filter(
        leading_key.isNull() | _in_ranges(leading_key, sorted(ranges))
    )
    return (
        in_range_df
        if key_count > _MOST_BROADCAST_KEYS
        else _filter_by_bitmap(in_range_df, keys_df, columns)
    )


def prefilter_by_grouped_keys(
    rows: DataFrame, keys_df: DataFrame, group_col: str, key_col: str
) -> DataFrame:
    """Prefilter on two columns like `prefilter_by_keys`, for keys that are skewed towards a few groups.

    The largest groups bypass the filter until the remaining keys fit the bitmap. Rows with a null group are dropped.
    """
    keys_df = keys_df.dropna(subset=group_col)
    largest_groups = (
        keys_df.groupBy(group_col)
        .count()
        .orderBy(F.desc("count"), group_col)
        .take(_MAX_RANGES)
    )
    cumulative_counts = list(
        accumulate((size for _, size in largest_groups), initial=0)
    )
    key_count = (
        cumulative_counts[-1] if len(largest_groups) < _MAX_RANGES else keys_df.count()
    )
    skewed_groups = [
        value
        for (value, _), prior_count in zip(largest_groups, cumulative_counts)
        if key_count - prior_count > _MOST_BROADCAST_KEYS
    ]
    rows = rows.dropna(subset=group_col)
    is_skewed = F.col(group_col).isin(skewed_groups)
    filtered_df = _filter_by_bitmap(
        rows.filter(~is_skewed), keys_df.filter(~is_skewed), [group_col, key_col]
    )
    return filtered_df.unionByName(rows.filter(is_skewed))


def range_partition_and_sort(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort the rows so that readers can skip output files using min/max statistics."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def ensure_min_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are too few partitions for the cluster. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if rows.rdd.getNumPartitions() * 2 < parallelism
        else rows
    )
