"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import collect_by_key, values
from txnrisk.llm import queries
from txnrisk.llm.embedding_dedup import (
    CrossPolytopeIndex,
    find_near_duplicate_vectors,
    hadamard_transform,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
        )
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.array_equal(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("dimensions", [64, 300])
def test_recall_at_threshold_is_high_and_unrelated_vectors_rarely_collide(dimensions):
    base_vectors, noise = (
        l2_normalize(samples)
        for samples in np.random.default_rng(1).normal(size=(2, 1_500, dimensions))
    )
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    base_codes, near_codes, unrelated_codes = map(
        CrossPolytopeIndex().codes,
        (
            base_vectors,
            0.98 * base_vectors + math.sqrt(1 - 0.98**2) * orthogonal,
            noise,
        ),
    )

    def compute_collision_rate(codes):
        return (
            ((base_codes == codes[:, :, :1]) | (codes == base_codes[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(near_codes) >= 0.995
        and compute_collision_rate(unrelated_codes) == 0
    )


def test_dense_cluster_links_and_components_match_brute_force_with_small_blocks(
    strained,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 24))
    vectors = (
        centroids[np.r_[[0] * 120, rng.integers(1, 40, 200)]]
        + rng.normal(size=(320, 24)) * 0.13
    )
    vectors = np.r_[vectors, [vectors[0]] * 60, vectors[200:210] * 3].astype(np.float32)
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    embeddings_df = create_embeddings_df(
        strained, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = collect_by_key(
        find_near_duplicate_vectors(embeddings_df, within="label", block_rows=16),
        "vec_id",
    )
    assert values(actual, "n_links") == dict(enumerate(adjacency.sum(axis=1) - 1))
    assert values(actual, "component_id") == find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 0),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e-40, 2e-40], 0),
        (32, [1e38, 2e38], 0),
    ]
    rows += [(40, [1.0] * 5_000, 0), (41, [1.0] * 4_999 + [2.0], 0)]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(create_embeddings_df(spark, rows)), within="label"
    ).collect()
    expected_duplicates = {
        30: (2, 30, True),
        31: (2, 30, False),
        32: (2, 30, False),
        40: (1, 40, True),
        41: (1, 40, False),
    }
    expected = [
        (vec_id, *expected_duplicates.get(vec_id, (0, vec_id, True)))
        for vec_id, _, _ in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_query_returns_one_row_per_vector(spark, sample_dir):
    result_df = queries.embedding_duplicates(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        len(collect_by_key(result_df, "vec_id"))
        == queries.read_table(spark, sample_dir, "embeddings").count()
    )
