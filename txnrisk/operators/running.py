"""Running sums that scale to arbitrarily large groups.

A plain window processes each group in a single task. Here, groups are split into contiguous blocks that are
summed in parallel, and only the block totals are propagated as offsets to later blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.operators.skew import HotKeys, with_step_results
from txnrisk.session import shuffle_partitions
from txnrisk.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Range-partition rows into evenly sized blocks and store the partition id in `_block`.

    Boundaries are sampled from the data, so both dense and sparse ranges are split evenly. They are
    nondeterministic across executions: read the result only once, or materialize it.
    """
    return rows.repartitionByRange(*keys, order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def one_task_per_block(rows: DataFrame, block: str = BLOCK_COLUMN) -> DataFrame:
    """Shuffle each block to its own partition; hash partitioning on so few keys would cause collisions."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), block)


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of all preceding rows in an ordered window, or 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    measures: Sequence[str],
) -> DataFrame:
    """Add `<measure>_before` (the exclusive running sum per group) and `<measure>_total` (the group total).

    `rows` must have one row per group and `order_by` value. Pre-aggregating ties also prevents
    a frequent value from skewing one block.
    """
    # Wrap the keys in a struct to make the join below null-safe.
    grouped = assign_range_blocks(rows, keys, order_by).withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )
    blocks = materialize(grouped, "blocks")
    group_window = Window.partitionBy("_group")
    block_offsets = (
        blocks.groupBy("_group", BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_group",
            BLOCK_COLUMN,
            *(
                sum_before(name, group_window.orderBy(BLOCK_COLUMN)).alias(
                    f"{name}_before"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    block_window = Window.partitionBy("_group", BLOCK_COLUMN).orderBy(order_by)
    return (
        one_task_per_block(blocks.join(block_offsets, ["_group", BLOCK_COLUMN]))
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before")
                + sum_before(name, block_window)
                for name in measures
            }
        )
        .drop("_group", BLOCK_COLUMN)
    )


def with_cumulative_sums(
    rows: DataFrame,
    hot_keys: HotKeys,
    time_column: str,
    measures: Mapping[str, Column],
    include_present: bool,
) -> DataFrame:
    """Add cumulative sums of `measures` per key, ordered by the integer `time_column`.

    Rows with the current row's time value are all included if `include_present` is set, and all excluded otherwise.
    Regular keys use a single window. Hot keys are aggregated to one row per time value, summed in blocks
    and joined back, salted by `transaction_id`.
    """

    def sum_in_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(hot_keys.column).orderBy(time_column)
        window = window.rangeBetween(
            Window.unboundedPreceding, 0 if include_present else -1
        )
        return subset.withColumns(
            {
                name: F.coalesce(F.sum(value).over(window), F.lit(0))
                for name, value in measures.items()
            }
        )

    def accumulate_totals(aggregated: DataFrame) -> DataFrame:
        sums = {
            name: F.col(f"_{name}_before")
            + (F.col(f"_{name}") if include_present else 0)
            for name in measures
        }
        summed = running_sums(
            aggregated,
            [hot_keys.column],
            time_column,
            [f"_{name}" for name in measures],
        )
        return summed.withColumns(sums).select(*aggregated.columns, *sums)

    def sum_in_blocks(subset: DataFrame) -> DataFrame:
        totals = [
            F.coalesce(F.sum(value), F.lit(0)).alias(f"_{name}")
            for name, value in measures.items()
        ]
        return with_step_results(
            subset,
            [hot_keys.column, time_column],
            "transaction_id",
            totals,
            accumulate_totals,
        )

    return hot_keys.route(rows, usual=sum_in_window, hot=sum_in_blocks)


def exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return each group's `value` at ascending rank ceil(k * n / num_buckets), for `k` from 1 to num_buckets - 1.

    `value_counts` has one row per group and `value`, with its frequency in `row_count`.
    """
    ranked = running_sums(value_counts, keys, "value", ["row_count"])
    first_k = F.expr(f"row_count_before * {num_buckets} div row_count_total + 1")
    last_k = F.expr(
        f"least((row_count_before + row_count) * {num_buckets} div row_count_total, {num_buckets - 1})"
    )
    return ranked.filter(first_k <= last_k).select(
        *keys, F.explode(F.sequence(first_k, last_k)).alias("k"), "value"
    )
