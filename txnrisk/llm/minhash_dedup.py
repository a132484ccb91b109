"""Near-duplicate detection with a multi-index Hamming join on MinHash signatures and exact Jaccard verification.

Two documents are linked if their signatures are within the scheme's radius and the similarity of their shingle sets
reaches the threshold. The join either compares each such pair or shows that it is already connected:

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Documents that share a bucket form candidate groups, split into blocks. Each block is compared internally and
   against the group's center. This connects most of a large cluster in linear time.
3. In buckets that still span several components, the signatures of unconnected members are compared. Each of
   those members then probes the blocks that contain a close signature and is verified against their texts.

Candidates are never capped. Cost is quadratic only in documents that are similar but not connected.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txnrisk.llm.batches import as_bytes, to_list_array, apply_text_udf
from txnrisk.llm.buckets import (
    TILE_KEYS,
    ColumnArrays,
    replicate_to_tiles,
    propagate_min_labels,
    map_tiles,
    get_probe_and_index_rows,
    prune_singleton_buckets,
)
from txnrisk.llm.columns import quoted, make_unique_column_name, sanitize_text
from txnrisk.llm.signatures import SignatureScheme, shingle_set
from txnrisk.operators.network import connected_components
from txnrisk.operators.skew import with_group_aggregates
from txnrisk.sources.scratch import materialize, materialize_result

_BLOCK_BYTES = 2**21
_MATRIX_CELLS = 2**21
# Ratio of rows per signature tile to rows per text tile.
_SIGNATURES_PER_TEXT = 4
_BLOCK_PROBE_COLUMNS = ("doc_id", "component", "block")


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.r_[False, is_duplicate]
    equals_next = np.r_[is_duplicate, False]
    rows = set_ids[order][equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, step := _MATRIX_CELLS // len(sets)):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, num_columns - start)), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Executor-side signature computation, candidate matching and verification."""

    shingle_words: int
    threshold: Fraction
    scheme: SignatureScheme

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, digest and signature of each text's shingle set."""
        sets = [shingle_set(text, self.shingle_words) for text in as_bytes(texts)]
        signatures = to_list_array(
            np.stack(list(map(self.scheme.sign, sets))),
            [self.scheme.chunks] * len(sets),
        )
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxh3_128_digest, sets)),
            signatures,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def visits(self, tile: pa.RecordBatch) -> ColumnArrays | None:
        """For each probe row in a bucket, find the other blocks with a close signature from another component.

        A close pair is emitted by only one of its documents, and only in the first bucket they share or in a
        merged bucket, which has a negative id.
        """
        probes, indexed = get_probe_and_index_rows(tile)
        ids, components, blocks = (
            tile[name].to_numpy() for name in ("doc_id", "component", "block")
        )
        in_largest = tile["in_largest"].to_numpy(zero_copy_only=False)
        is_candidate = in_largest[indexed] | (
            components[probes, None] < components[indexed]
        )
        is_candidate &= blocks[probes, None] != blocks[indexed]
        if not is_candidate.any():
            return None
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        left, right = np.nonzero(
            is_candidate
            & self.scheme.are_close(signatures[probes], signatures[indexed])
        )
        pairs = np.stack([probes[left], indexed[right]])
        if (bucket := tile["bucket"][0].as_py()) >= 0:
            pairs = self.scheme.first_meeting_in(bucket, signatures, pairs)
        block_ids, block_indices = np.unique(blocks, return_inverse=True)
        probe_rows, targets = np.divmod(
            np.unique(pairs[0] * len(block_ids) + block_indices[pairs[1]]),
            len(block_ids),
        )
        return dict(
            zip(
                _BLOCK_PROBE_COLUMNS,
                (ids[probe_rows], components[probe_rows], block_ids[targets]),
            )
        )

    def confirmed_links(self, tile: pa.RecordBatch) -> ColumnArrays:
        """Return a minimal set of edges between a tile's components that connects all its near duplicates."""
        sets = [
            shingle_set(text, self.shingle_words) for text in as_bytes(tile["text"])
        ]
        signatures = np.stack(list(map(self.scheme.sign, sets)))
        components = tile["component"].to_numpy()
        (probes, indexed), adjacency = get_probe_and_index_rows(tile), np.zeros(
            (len(tile), len(tile)), bool
        )
        adjacency[np.ix_(probes, indexed)] = self.scheme.are_close(
            signatures[probes], signatures[indexed]
        )
        adjacency &= components[:, None] != components
        left, right = np.nonzero(adjacency)
        clusters = propagate_min_labels(np.arange(len(tile)), left, right)
        for cluster in np.unique(clusters[left]):
            rows = np.flatnonzero(clusters == cluster)
            intersections = _intersection_sizes([sets[row] for row in rows])
            sizes = [len(sets[row]) for row in rows]
            unions = np.add.outer(sizes, sizes) - intersections
            is_similar = (
                intersections * self.threshold.denominator
                >= unions * self.threshold.numerator
            )
            adjacency[np.ix_(rows, rows)] &= is_similar & (intersections > 0)
        labels, rows = np.unique(components, return_index=True)
        min_labels = propagate_min_labels(components, *np.nonzero(adjacency))[rows]
        return {
            "node": labels[labels != min_labels],
            "other": min_labels[labels != min_labels],
        }


def _build_candidate_groups(
    entries: DataFrame, texts: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts and block assignments of documents that share a bucket.

    A candidate group is keyed by its `anchor`, the minimum id in any of the document's buckets, and has `parts`
    blocks. Its center is the member with the largest total bucket size, which tends to be the original document.
    `is_dense` marks multi-block groups whose members' buckets contain more pairs than the group itself.
    """
    buckets = with_group_aggregates(
        entries, "bucket", "doc_id", size=(F.sum, F.lit(1)), least=(F.min, "doc_id")
    )
    candidates = buckets.filter("size > 1").groupBy("doc_id")
    candidates = candidates.agg(
        F.min("least").alias("anchor"), F.sum("size").alias("company")
    )
    members = materialize(
        texts.join(candidates, "doc_id").withColumn("bytes", F.octet_length("text")),
        "neighbours",
    )
    assignments = with_group_aggregates(
        members.drop("text"),
        "anchor",
        "doc_id",
        load=(
            F.sum,
            F.least(
                F.greatest("bytes", F.lit(_BLOCK_BYTES // block_rows)),
                F.lit(_BLOCK_BYTES),
            ),
        ),
        centre=(F.max, F.struct("company", "doc_id")),
        size=(F.sum, F.lit(1.0)),
        pairs=(F.sum, F.col("company").cast("double")),
    )
    assignments = assignments.withColumn(
        "parts", F.ceil(F.col("load") / _BLOCK_BYTES)
    ).select(
        "doc_id",
        "anchor",
        "parts",
        F.xxhash64("anchor", F.pmod(F.xxhash64("anchor", "doc_id"), "parts")).alias(
            "block"
        ),
        (F.col("centre.doc_id") == F.col("doc_id")).alias("is_centre"),
        F.expr("parts > 1 AND pairs > size * size AS is_dense"),
    )
    return members.select("doc_id", "text"), materialize(assignments, "places")


def _tiles_within_blocks(assignments: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's center to all blocks of that group."""
    all_blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda part: F.xxhash64("anchor", part),
    )
    blocks = F.explode(
        F.when(F.col("is_centre"), all_blocks).otherwise(F.array("block"))
    )
    return assignments.select("doc_id", blocks.alias("bucket")).selectExpr(
        "*",
        "0 AS probe_block",
        "0 AS index_block",
        "true AS probes",
        "true AS indexed",
        "doc_id AS component",
    )


def _unresolved_bucket_entries(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Return the entries of buckets spanning several components and blocks, flagging those in the largest component.

    Entries are pre-aggregated to one row per bucket and block, listing at most a few hundred members, so a large
    group costs one row per block and hash table instead of one per document and hash table. The buckets of a dense
    candidate group contain nearly the same documents, so they are merged and their documents deduplicated.
    """
    component = F.struct("component_size", "component")
    block_stats = entries.join(known.drop("signature"), "doc_id").groupBy(
        "bucket", "block"
    )
    block_stats = block_stats.agg(
        F.max(component).alias("own_largest"),
        F.min(component).alias("own_smallest"),
        F.min(F.struct("doc_id", "dense_anchor")).alias("first_member"),
        F.collect_list(F.struct("doc_id", "component")).alias("members"),
    )
    aggregates = {
        "largest": (F.max, "own_largest"),
        "smallest": (F.min, "own_smallest"),
    }
    aggregates |= {"last_block": (F.max, "block"), "first_block": (F.min, "block")}
    aggregates |= {"owner": (F.min, "first_member")}
    buckets = with_group_aggregates(
        materialize(block_stats, "bucket-shares"), "bucket", "block", **aggregates
    )
    merged_bucket_sql = (
        "-1 - shiftrightunsigned(xxhash64(owner.dense_anchor, largest.component), 1)"
    )
    predicates = {
        "settled": "member.component = largest.component",
        "loose": "member.component != largest.component",
    }
    member_ids = {
        name: F.expr(f"filter(members, member -> {sql}).doc_id")
        for name, sql in predicates.items()
    }
    return (
        buckets.filter("largest != smallest AND last_block != first_block")
        .groupBy(
            F.expr(
                f"if(owner.dense_anchor IS NULL, bucket, {merged_bucket_sql})"
            ).alias("bucket"),
            "block",
        )
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(ids))).alias(name)
                for name, ids in member_ids.items()
            )
        )
        .select(
            "*", F.posexplode(F.concat("settled", "loose")).alias("place", "doc_id")
        )
        .selectExpr("bucket", "doc_id", "block", "place < size(settled) AS in_largest")
    )


def _visits(
    entries: DataFrame,
    known: DataFrame,
    comparison: _SimilarityMatcher,
    block_rows: int,
) -> DataFrame:
    """Find the additional blocks each document must probe, given the components and signatures in `known`.

    Members of a bucket's largest component are compared only with the other components, not with each other.
    """
    unresolved = _unresolved_bucket_entries(entries, known).selectExpr(
        "*", "NOT in_largest AS probes", "true AS indexed"
    )
    tiles = replicate_to_tiles(
        materialize(unresolved, "unsettled"),
        "doc_id",
        _SIGNATURES_PER_TEXT * block_rows,
        together="block",
    )
    tiles = tiles.join(known.select("doc_id", "component", "signature"), "doc_id")
    return map_tiles(tiles, TILE_KEYS, comparison.visits, _BLOCK_PROBE_COLUMNS)


def _tiles_across_blocks(
    probes: DataFrame, known: DataFrame, block_rows: int
) -> DataFrame:
    """Build tiles that pair each probed block with its probe documents, in batches of `block_rows`."""
    tile_rows = (
        probes.distinct()
        .withColumn("probes", F.lit(True))
        .union(known.select(*_BLOCK_PROBE_COLUMNS, F.lit(False)))
    )
    tile_rows = tile_rows.selectExpr(
        "doc_id", "component", "block AS bucket", "probes", "NOT probes AS indexed"
    )
    return replicate_to_tiles(tile_rows, "doc_id", block_rows)


def _find_duplicate_edges(
    texts: DataFrame,
    signatures: DataFrame,
    comparison: _SimilarityMatcher,
    block_rows: int,
) -> DataFrame:
    """Return edges (`node`, `other`) that connect the near duplicates among documents with distinct shingle sets."""
    entries = prune_singleton_buckets(
        comparison.scheme.bucket_entries(signatures), "doc_id"
    )
    texts, assignments = _build_candidate_groups(entries, texts, block_rows)

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles.join(texts, "doc_id"),
            TILE_KEYS,
            comparison.confirmed_links,
            ["node", "other"],
        )

    components = connected_components(
        verify_candidates(_tiles_within_blocks(assignments))
    ).toDF("doc_id", "component")
    components = with_group_aggregates(
        components, "component", "doc_id", size=(F.sum, F.lit(1))
    )
    nodes = assignments.join(signatures, "doc_id").join(components, "doc_id", "left")
    nodes = nodes.withColumn("dense_anchor", F.when(F.col("is_dense"), F.col("anchor")))
    component_exprs = (
        "nvl(component, doc_id) AS component",
        "nvl(size, 1) AS component_size",
    )
    nodes = materialize(
        nodes.selectExpr(
            "doc_id", "block", "signature", "dense_anchor", *component_exprs
        ),
        "components",
    )
    cross_block_edges = verify_candidates(
        _tiles_across_blocks(
            _visits(entries, nodes, comparison, block_rows), nodes, block_rows
        )
    )
    return nodes.selectExpr("doc_id AS node", "component AS other").unionByName(
        cross_block_edges
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    scheme: SignatureScheme | None = None,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` marks the rows with that id.

    Documents are linked if the Jaccard similarity of their word shingles is at least `threshold`. There are no false
    positives. The default `scheme` misses one in 100,000 pairs exactly at the threshold, and far fewer above it.

    Text that is null or has no words matches nothing. Rows with a null id also match nothing; they are kept and
    have a null component. Rows that share an id are treated as one document with all of their texts. Empty input
    returns an empty result, and columns other than `doc_id` and `text` are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    scheme = scheme or SignatureScheme.for_threshold(threshold)
    matcher = _SimilarityMatcher(
        shingle_words, Fraction(threshold).limit_denominator(10**6), scheme
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    set_summary = apply_text_udf(
        matcher.describe,
        "n_shingles long, digest binary, signature array<long>",
        F.col("text"),
    )
    signatures = materialize(
        texts.select("doc_id", set_summary.alias("set")).select("doc_id", "set.*"),
        "signatures",
    )

    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = with_group_aggregates(
        eligible.select("doc_id", "digest"), "digest", "doc_id", other=(F.min, "doc_id")
    )
    exact_edges = digest_groups.filter("doc_id != other").selectExpr(
        "doc_id AS node", "other"
    )
    distinct_sets = (
        eligible.groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )
    fuzzy_edges = materialize_result(
        lambda: _find_duplicate_edges(texts, distinct_sets, matcher, block_rows),
        "links",
    )
    components = connected_components(exact_edges.unionByName(fuzzy_edges))
    return (
        signatures.join(components.toDF("doc_id", "component"), "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "nvl(component, doc_id) AS component_id")
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the minimum id, and all rows with a null id."""
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    rank_col = make_unique_column_name(docs, "rank")
    retained = docs.filter("doc_id IS NOT NULL").join(duplicate_ids, "doc_id", "anti")
    retained = retained.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
    )
    return (
        retained.filter(F.col(rank_col) == 1)
        .select(*map(quoted, docs.columns))
        .union(docs.filter("doc_id IS NULL"))
    )
