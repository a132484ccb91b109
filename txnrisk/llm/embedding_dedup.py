"""Near-duplicate vector detection using multi-probe cross-polytope LSH and exact cosine verification.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance" (2015).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import to_list_array
from txnrisk.llm.buckets import (
    TILE_KEYS,
    ColumnArrays,
    replicate_to_tiles,
    propagate_min_labels,
    map_tiles,
    get_probe_and_index_rows,
    prune_singleton_buckets,
)
from txnrisk.llm.columns import quoted
from txnrisk.operators.network import connected_components
from txnrisk.operators.skew import with_group_aggregates
from txnrisk.sources.scratch import materialize, materialize_result

_ROTATION_ROUNDS = 3
# A low-dimensional cross-polytope has few vertices, so short vectors are zero-padded.
_MIN_DIMENSIONS = 64
_CELLS_PER_CHUNK = 2**17


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    half = len(values) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(values, order="C")
        np.add(values[:half], values[half:], out=transformed[0::2])
        np.subtract(values[:half], values[half:], out=transformed[1::2])
        values = transformed
    return values


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow on extreme values."""
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index of `tables` hash tables, each keyed by the vertices nearest to `hashes` rotations of a vector.

    In each table, a vector is indexed in its primary bucket and probes `probes` buckets, primary first. The
    defaults give over 99.9% recall at cosine similarity 0.98. Increase `hashes` to keep buckets small on larger
    datasets. Increase `tables` or `probes` to recover recall, for example at a lower threshold.
    """

    tables: int = 10
    hashes: int = 4
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (self.tables > 0 and 0 < self.probes <= self.hashes + 1):
            raise ValueError(
                "An index needs a table, and from one probe to one more than its hashes"
            )

    def _rotations(self, vectors: np.ndarray) -> np.ndarray:
        """Return pseudo-random rotations of each vector, with shape (dimensions, vectors, tables, hashes)."""
        padded_dim = max(_MIN_DIMENSIONS, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (_ROTATION_ROUNDS, padded_dim, 1, self.tables, self.hashes)
        rotated = np.zeros((padded_dim, len(vectors), 1, 1), np.float32)
        rotated[: vectors.shape[1], :, 0, 0] = _l2_normalize(vectors).T
        for signs in np.random.RandomState(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return rotated

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket codes to probe, with shape (vectors, tables, probes).

        Each extra probe uses the second-nearest vertex for one hash, in order of increasing score gap.
        """
        rotated = self._rotations(vectors)
        scores = np.concatenate([rotated, -rotated])
        best = scores.argmax(axis=0)
        gap = scores.max(axis=0)
        np.put_along_axis(scores, best[None], -np.inf, axis=0)
        second_best = scores.argmax(axis=0)
        gap = gap - scores.max(axis=0)
        place_values = (len(scores) + 1) ** np.arange(self.hashes, dtype=np.int64)
        perturbed_hashes = np.argsort(gap, axis=2, kind="stable")[
            :, :, : self.probes - 1
        ]
        primary_codes = (best * place_values).sum(axis=2, keepdims=True)
        extra_codes = primary_codes + np.take_along_axis(
            (second_best - best) * place_values, perturbed_hashes, axis=2
        )
        return np.concatenate([primary_codes, extra_codes], axis=2).astype(np.int32)

    def code_lists(self, vectors: pa.Array) -> pa.Array:
        """Compute `codes` for a batch of variable-length vectors, returning one flat list per vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.zeros((len(vectors), self.tables, self.probes), np.int32)
        for length in np.unique(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            chunk_size = max(
                1,
                _CELLS_PER_CHUNK
                // (max(length, _MIN_DIMENSIONS) * self.tables * self.hashes),
            )
            for chunk in np.split(
                row_indices, range(chunk_size, len(row_indices), chunk_size)
            ):
                codes[chunk] = self.codes(
                    vectors.take(chunk).flatten().to_numpy().reshape(len(chunk), length)
                )
        return to_list_array(codes, [self.tables * self.probes] * len(vectors))


def _verify_candidate_links(
    tile: pa.RecordBatch, index: CrossPolytopeIndex, threshold: float
) -> ColumnArrays | None:
    """Verify a tile's candidate pairs and return each vector's partial `links` count and minimum connected id.

    A pair may collide in several tables and in both probe directions. It is counted only in the first such
    table, and only from the smaller id if it is found in both directions.
    """
    probe_rows, index_rows = get_probe_and_index_rows(tile)
    vectors = _l2_normalize(tile["vector"].flatten().to_numpy().reshape(len(tile), -1))
    left, right = np.nonzero(
        (vectors[probe_rows] @ vectors[index_rows].T >= threshold)
        & (probe_rows[:, None] != index_rows)
    )
    left, right = probe_rows[left], index_rows[right]
    codes = (
        tile["codes"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), index.tables, index.probes)
    )

    def is_probe_hit(
        query: np.ndarray, candidate: np.ndarray, table: int
    ) -> np.ndarray:
        return (codes[query, table] == codes[candidate, table, :1]).any(axis=1)

    table = tile["table"][0].as_py()
    for earlier_table in range(table):
        if not len(left):
            return None
        is_new_pair = ~(
            is_probe_hit(left, right, earlier_table)
            | is_probe_hit(right, left, earlier_table)
        )
        left = left[is_new_pair]
        right = right[is_new_pair]
    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    is_canonical = (ids[left] < ids[right]) | (
        (ids[left] > ids[right]) & ~is_probe_hit(right, left, table)
    )
    left = left[is_canonical]
    right = right[is_canonical]
    links = np.bincount(
        np.r_[left, right], copy_counts[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    return {
        "node": ids[links > 0],
        "links": links[links > 0],
        "other": propagate_min_labels(ids, left, right)[links > 0],
    }


def _find_similarity_links(
    unique_vectors: DataFrame,
    index: CrossPolytopeIndex,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return partial `links` counts per `node`, each with an `other` node in the same connected component."""

    def compute_codes(vectors: pa.Array) -> pa.Array:
        return index.code_lists(vectors)

    hashed = unique_vectors.select(
        "vec_id", "group", "vector", "copies", F.size("vector").alias("length")
    )
    hashed = materialize(
        hashed.withColumn("codes", F.arrow_udf(compute_codes, "array<int>")("vector")),
        "codes",
    )
    entries = hashed.selectExpr(
        "vec_id", "group", "length", "posexplode(codes) AS (slot, code)"
    )
    table_expr = f"slot div {index.probes}"
    entries = entries.selectExpr(
        "vec_id", "slot", f"xxhash64(group, length, {table_expr}, code) AS bucket"
    )
    role_exprs = ("true AS probes", f"slot % {index.probes} = 0 AS indexed")
    candidates = prune_singleton_buckets(entries, "vec_id").selectExpr(
        "vec_id", "bucket", f"{table_expr} AS table", *role_exprs
    )
    tiles = replicate_to_tiles(candidates, "vec_id", block_rows).join(hashed, "vec_id")
    verify = partial(_verify_candidate_links, index=index, threshold=threshold)
    return map_tiles(
        tiles,
        [*TILE_KEYS, "group", "length", "table"],
        verify,
        ["node", "links", "other"],
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` flags rows with that id.

    Two rows are linked if their `embedding` cosine similarity, in double precision, is at least `threshold`
    and they match on the `within` column, if given. There are no false positives; `index` controls recall.
    Identical vectors are deduplicated before the search, and links are counted per tile without emitting pairs.

    Null vectors, zero vectors, vectors with null or non-finite values, and rows with a null id or null `within`
    value are never linked, nor are vectors of different lengths. A row with a null id is kept and has no
    component. Rows that share an id count as one item. Empty input gives empty output; other columns are ignored.
    """
    group = F.lit(0) if within is None else quoted(within)
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        group.alias("group"),
        F.col("embedding").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = vectors.dropna(subset=["vec_id", "group"]).filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )
    digest_parts = (
        F.xxhash64(F.lit(salt), "group", "vector").alias(salt)
        for salt in ("upper", "lower")
    )
    valid = valid.withColumn("digest", F.struct(*digest_parts))
    members = valid.select("vec_id", "digest").distinct()
    members = with_group_aggregates(
        members, "digest", "vec_id", node=(F.min, "vec_id"), copies=(F.sum, F.lit(1))
    )
    members = materialize(members, "identical-vectors")
    unique_vectors = valid.join(
        members.filter("vec_id = node"), ["vec_id", "digest"]
    ).dropDuplicates(["vec_id", "digest"])
    links = materialize_result(
        lambda: _find_similarity_links(unique_vectors, index, threshold, block_rows),
        "links",
    )

    edges = members.selectExpr("node", "vec_id AS other", "copies").unionByName(
        links, allowMissingColumns=True
    )
    degrees = with_group_aggregates(
        edges, "node", "other", beyond_copies=(F.sum, "links")
    ).filter("copies IS NOT NULL")
    degrees = (
        degrees.groupBy("other")
        .agg(F.expr("sum(copies - 1 + nvl(beyond_copies, 0))"))
        .toDF("vec_id", "links")
    )
    return (
        vectors.join(degrees, "vec_id", "left")
        .join(connected_components(edges).toDF("vec_id", "component"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
