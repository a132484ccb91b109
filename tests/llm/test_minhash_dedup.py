"""Test MinHash deduplication against brute-force pairwise Jaccard similarity."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_by_key, values
from txnrisk.llm import minhash_dedup, queries
from txnrisk.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from txnrisk.llm.signatures import SignatureScheme, shingle_set


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def assert_matches_brute_force(
    actual: dict, texts: dict, shingle_size: int, threshold: Fraction
):
    shingles_by_id = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingles_by_id.items(), 2
        )
        if left_set & right_set
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
    assert edges and values(actual, "n_shingles") == {
        doc_id: len(shingles) for doc_id, shingles in shingles_by_id.items()
    }
    assert values(actual, "component_id") == find_connected_components(
        shingles_by_id, edges
    )
    assert all(
        row["kept"] == (doc_id == row["component_id"]) for doc_id, row in actual.items()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    texts = values(
        collect_by_key(queries.read_table(spark, sample_dir, "documents"), "doc_id"),
        "text",
    )
    assert_matches_brute_force(
        collect_by_key(queries.near_duplicates(spark, sample_dir), "doc_id"),
        texts,
        3,
        Fraction(85, 100),
    )


def test_large_groups_chains_and_borderline_pairs_match_brute_force_with_small_blocks(
    strained,
):
    rng = random.Random(2)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"n{i}" for i in range(22)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(150)
    ] + edit_chain
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ] + [shared_prefix.upper(), shared_prefix] * 20
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
        "Ä b",
        "ä b",
        "ä b",
        "ä\vB",
        None,
    ]
    texts = rng.sample(texts, len(texts))
    result_df = find_near_duplicates(
        create_documents_df(strained, texts),
        shingle_words=3,
        threshold=0.85,
        block_rows=8,
    )
    assert_matches_brute_force(
        collect_by_key(result_df, "doc_id"),
        dict(enumerate(texts)),
        3,
        Fraction(85, 100),
    )


def test_deduplicates_variants_of_one_document_without_block_comparisons(
    spark, monkeypatch
):
    def plan_and_count_visits(*args):
        visits_df = plan_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    rng = random.Random(3)
    visit_counts = []
    plan_visits = minhash_dedup._visits
    monkeypatch.setattr(minhash_dedup, "_visits", plan_and_count_visits)
    base_text = generate_text(rng, 100)
    texts = [*(apply_random_edits(rng, base_text, 2) for _ in range(300)), base_text]
    assert (
        find_near_duplicates(create_documents_df(spark, texts), block_rows=8)
        .filter("kept")
        .count()
        == 1
    )
    assert visit_counts == [0]


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme.for_threshold(0.8), SignatureScheme(4, 8, chunk_errors=2, bits=4)],
)
def test_signatures_within_hamming_radius_always_share_a_bucket(spark, scheme):
    rng = np.random.default_rng(4)
    signatures = np.tile(scheme.sign(shingle_set(b"some words to sign", 2)), (201, 1))
    symbols = signatures.view(np.uint8).reshape(len(signatures), scheme.chunks, 8)
    for row in symbols[1:]:
        # Worst case: all chunks except one exceed the per-chunk error tolerance by a single symbol.
        for chunk, is_within_tolerance in zip(row, rng.permutation(scheme.chunks) == 0):
            chunk[
                rng.choice(
                    scheme.chunk_symbols,
                    scheme.chunk_errors + 1 - is_within_tolerance,
                    replace=False,
                )
            ] ^= 1
    assert scheme.are_close(signatures[:1], signatures).all()
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(signatures)), "signature": signatures.tolist()})
    )
    buckets_df = scheme.bucket_entries(signatures_df)
    assert (
        buckets_df.join(buckets_df.filter("doc_id = 0"), "bucket", "semi")
        .select("doc_id")
        .distinct()
        .count()
        == 201
    )


def test_signature_distance_estimates_jaccard_similarity():
    scheme = SignatureScheme.for_threshold(0.85)
    rng = np.random.default_rng(5)
    unions = rng.integers(0, 2**63, (500, 200), np.uint64)
    pairs = [(scheme.sign(union[:185]), scheme.sign(union[15:])) for union in unions]
    distances = [
        np.count_nonzero(left.view(np.uint8) != right.view(np.uint8))
        for left, right in pairs
    ]
    assert np.mean(distances) == pytest.approx(0.15 * scheme.symbols, rel=0.05)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * scheme.symbols, rel=0.2)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents_df(spark)
    actual = sorted(
        map(tuple, find_near_duplicates(docs).drop("n_shingles").collect()), key=str
    )
    expected_retained = [
        (doc_id, doc_id, True) for doc_id in (0, 1, 2, 3, 4, 4, 5, 7, 8, None)
    ]
    assert actual == sorted([*expected_retained, (6, 5, False)], key=str)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        None,
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
