"""Isotonic calibration that maps scores inflated by class weights to observed fraud probabilities."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.running import (
    BLOCK_COLUMN,
    assign_range_blocks,
    one_task_per_block,
)
from txnrisk.schema import LABEL
from txnrisk.sources.scratch import materialize


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent score pools until their fraud rates are strictly increasing.

    Each pool is identified by its lowest score and first block, and extends through `last_block`.
    """
    pools = pools.sort_by("score")
    row_counts, fraud_counts = (
        pools["row_count"].to_numpy(),
        pools["fraud_count"].to_numpy(),
    )
    # Merge consecutive zero-fraud pools up front: they always end up in one pool and cover most of the scores.
    starts = np.flatnonzero((fraud_counts > 0) | np.r_[True, fraud_counts[:-1] > 0])
    pool_stack: list[tuple[int, int, int]] = []
    for start, row_count, fraud_count in zip(
        starts,
        *(
            np.add.reduceat(counts, starts).tolist()
            for counts in (row_counts, fraud_counts)
        ),
    ):
        while (
            pool_stack
            and pool_stack[-1][2] * row_count >= fraud_count * pool_stack[-1][1]
        ):
            start, prev_row_count, prev_fraud_count = pool_stack.pop()
            row_count = row_count + prev_row_count
            fraud_count = fraud_count + prev_fraud_count
        pool_stack.append((start, row_count, fraud_count))
    starts, row_counts, fraud_counts = map(np.array, zip(*pool_stack))
    last_blocks = np.maximum.reduceat(pools["last_block"].to_numpy(), starts)
    merged_columns = {
        "row_count": row_counts,
        "fraud_count": fraud_counts,
        "last_block": last_blocks,
    }
    return pa.table(
        {name: pools[name].take(starts) for name in pools.column_names} | merged_columns
    )


def calibrate_scores(
    scored_df: DataFrame, group_cols: Sequence[str] = (), fan_in: int = 256
) -> DataFrame:
    """Return the row count, fraud count and exact isotonic regression value `calibrated` per group and distinct score.

    Pooling is order-independent, so the sorted blocks are pooled in parallel. The few remaining pools are then
    merged hierarchically, `fan_in` blocks at a time, until a single pass covers each group.
    """
    score_counts_df = scored_df.groupBy(*group_cols, "score").agg(
        F.count("*").alias("row_count"), F.sum(LABEL).alias("fraud_count")
    )
    score_counts_df = materialize(
        assign_range_blocks(score_counts_df, group_cols, "score"), "score-counts"
    )
    pools = score_counts_df.withColumn("last_block", F.col(BLOCK_COLUMN))
    section_sizes = [1]
    last_block = score_counts_df.agg(F.max(BLOCK_COLUMN)).first()[0] or 0
    while section_sizes[-1] <= last_block:
        section_sizes.append(section_sizes[-1] * fan_in)
    for section_size in section_sizes:
        pools = one_task_per_block(
            pools.withColumn(
                "section", F.expr(f"int({BLOCK_COLUMN} div {section_size})")
            ),
            "section",
        )
        pools = pools.groupBy(*group_cols, "section").applyInArrow(
            _pool_adjacent_violators, pools.schema
        )
    pool_starts_df = pools.select(
        *group_cols,
        F.explode(F.sequence(BLOCK_COLUMN, "last_block")).alias(BLOCK_COLUMN),
        "score",
        (F.col("fraud_count") / F.col("row_count")).alias("calibrated"),
    )
    # Fraud rates increase with the score, so the running maximum is the rate of the pool containing that score.
    return (
        one_task_per_block(
            score_counts_df.unionByName(pool_starts_df, allowMissingColumns=True)
        )
        .withColumn(
            "calibrated",
            F.max("calibrated").over(
                Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy("score")
            ),
        )
        .filter(F.col("row_count").isNotNull())
        .drop(BLOCK_COLUMN)
    )
