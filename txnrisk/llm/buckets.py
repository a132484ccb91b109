"""Pairwise comparison within hash buckets of any size, using fixed-size tiles.

An entry is a row that assigns one item to one `bucket`. Pairs exist only within a task, never as DataFrame rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import return_freed_memory
from txnrisk.operators.skew import with_group_aggregates
from txnrisk.sources.scratch import materialize

TILE_KEYS = ("bucket", "probe_block", "index_block")

_OUTPUT_ROWS = 8192

ColumnArrays = Mapping[str, np.ndarray]


def prune_singleton_buckets(df: DataFrame, id_col: str) -> DataFrame:
    """Drop single-entry buckets and materialize the result. A few singletons may remain.

    Nearly all buckets are singletons, and this drops them in one shuffle. Range partitioning on (bucket, id) stays
    balanced despite skew. The first and last rows of a batch are kept, as their buckets may span batches.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            same_bucket = np.r_[True, buckets[1:] == buckets[:-1], True]
            yield batch.filter(same_bucket[1:] | same_bucket[:-1])

    sorted_df = df.repartitionByRange("bucket", id_col).sortWithinPartitions("bucket")
    return materialize(
        sorted_df.mapInArrow(drop_singletons, df.schema), "shared-buckets"
    )


def _assign_block(key_col: str, n_blocks: Column | str) -> Column:
    """Hash `key_col` to one of a group's `n_blocks` blocks."""
    return F.pmod(F.xxhash64(F.lit("block"), key_col), n_blocks)


def replicate_to_tiles(
    df: DataFrame, id_col: str, block_size: int, together: str | None = None
) -> DataFrame:
    """Replicate entries into tiles so that each (probe, indexed) pair in a bucket occurs in exactly one tile.

    Entries have boolean columns `probes` and `indexed`; in the result these give their roles in the tile identified
    by `TILE_KEYS`. A tile has at most about `block_size` entries per role. Indexed entries with the same value in
    the `together` column are co-located in one block; no more than `block_size` of them may share a value.
    """
    counts = {
        f"{role}_blocks": (F.sum, F.col(role).cast("long"))
        for role in ("probes", "indexed")
    }
    counted_df = with_group_aggregates(df, "bucket", id_col, **counts).filter(
        "probes_blocks > 0 AND indexed_blocks > 0"
    )
    counted_df = counted_df.withColumns(
        {name: F.ceil(F.col(name) / block_size) for name in counts}
    )
    assigned_probe_block = F.when(
        F.col("probes"), _assign_block(id_col, "probes_blocks")
    )
    assigned_index_block = F.when(
        F.col("indexed"), _assign_block(together or id_col, "indexed_blocks")
    )

    def explode_blocks(replicate: Column, count_col: str, block_id: Column) -> Column:
        return F.explode(
            F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
                F.array(block_id)
            )
        )

    is_probe = F.col("probe_block").eqNullSafe(assigned_probe_block)
    return (
        counted_df.withColumn(
            "probe_block",
            explode_blocks(F.col("indexed"), "probes_blocks", assigned_probe_block),
        )
        .withColumn(
            "index_block",
            explode_blocks(is_probe, "indexed_blocks", assigned_index_block),
        )
        .withColumns(
            {
                "probes": is_probe,
                "indexed": F.col("index_block").eqNullSafe(assigned_index_block),
            }
        )
        .drop(*counts)
    )


def get_probe_and_index_rows(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of a tile's probe entries and of its indexed entries."""
    return [
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("probes", "indexed")
    ]


def _regroup_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per distinct key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        group_starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(group_starts)
        )
        pending = [batch.slice(group_starts[-1])]
    yield from pending


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], ColumnArrays | None],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `compare` to each group of two or more rows; it returns `output_cols` as long arrays, or None.

    Most tiles have only two or three rows, so many are sent per Arrow batch to avoid one UDF call per tile.
    """

    def concat_results(results: list[ColumnArrays]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([r[name] for r in results], dtype=np.int64)
                for name in output_cols
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_buffered = [], 0
        for tile in _regroup_batches(batches, keys):
            if len(tile) > 1 and (result := compare(tile)):
                results.append(result)
                n_buffered += len(result[output_cols[0]])
            if n_buffered >= _OUTPUT_ROWS:
                yield concat_results(results)
                results, n_buffered = [], 0
        if results:
            yield concat_results(results)
        return_freed_memory()

    output_schema = ", ".join(f"{name} long" for name in output_cols)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_schema)
    )


def propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each row's connected component, linked by `src`-`dst` edges or shared labels."""
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    parents = np.arange(len(unique_labels))
    src = nodes[src]
    dst = nodes[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return unique_labels[parents[nodes]]
