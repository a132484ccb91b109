"""Sequence packing: Karmarkar-Karp partitioning and round trips from packed sequences to document tokens."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_records
from txnrisk.llm import queries
from txnrisk.llm.batches import BoundedCache
from txnrisk.llm.packing import balanced_partition, pack_documents, pack_sizes
from txnrisk.llm.token_ids import TextEncoder

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aJs'ßÄµªİΣ².,!< \n\x1c\x85\xa0\xaď́", "'ll", "<|endoftext|>", "the"]
)


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def tokens_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(segments: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its segments are contiguous and non-empty."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        lengths[segment["sequence_id"]] += segment["length"]
    return list(lengths.values())


def test_karmarkar_karp_matches_known_partitions():
    assert [load for load, _ in balanced_partition([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balanced_partition([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    assert (
        len(pack_sizes([8, 7, 6, 5, 4], 16)),
        len(pack_sizes([8, 7, 6, 5, 4], 15)),
    ) == (2, 3)


@given(st.lists(st.integers(1, 50), max_size=60))
@settings(deadline=None, database=None)
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_sizes(sizes, 50)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 50 for load, items in windows
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    definition = Path(queries.resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @given(
        st.lists(
            EDGE_CASE_FRAGMENTS
            | st.characters(max_codepoint=255)
            | st.characters(codec="utf-8")
        ).map("".join)
    )
    @settings(max_examples=500, deadline=None, database=None)
    def assert_ids_match(text):
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(lambda x: 2 * x, capacity=10)
    assert [cache[key] for key in range(99)] == list(range(0, 198, 2))
    assert len(cache) <= 10 and 0 in cache


def test_query_covers_every_token_once_with_little_padding(
    spark, larger_sample_dir, tokens_of
):
    segments = collect_records(queries.packed_sequences(spark, larger_sample_dir))
    packed_counts = defaultdict(int)
    docs = queries.read_table(spark, larger_sample_dir, "documents").collect()
    tokens_by_doc = {row.doc_id: np.array(tokens_of(row.text), "<u4") for row in docs}
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids, start = tokens_by_doc[segment["doc_id"]], segment["start"]
        assert (start, segment["doc_tokens"]) == (
            packed_counts[segment["doc_id"]],
            len(ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            ids[start : start + segment["length"]]
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 2_048 and np.mean(lengths) >= 0.99 * 2_048


def test_packing_is_independent_of_partitioning_and_session_config(
    spark, strained, path
):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(0, 80)) for _ in range(300)]
    baseline, repartitioned = (
        collect_records(
            pack_documents(
                docs_df, path, 1, capacity=100, keep_whole=100, shard_bytes=9_000
            ).sort("doc_id", "start")
        )
        for docs_df in (
            create_documents_df(spark, texts),
            create_documents_df(strained, texts).repartition(7),
        )
    )
    assert baseline == repartitioned and max(get_sequence_lengths(baseline)) <= 100
    assert all(
        segment["length"] == segment["doc_tokens"]
        for segment in baseline
        if segment["doc_tokens"] <= 100
    )


def test_packs_all_edge_case_documents(spark, path, tokens_of):
    docs_df = create_edge_case_documents_df(spark)
    segments = collect_records(pack_documents(docs_df, path, 1))
    actual = defaultdict(list)
    expected = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        actual[segment["doc_id"]] += np.frombuffer(segment["ids"], "<u4").tolist()
    for row in docs_df.collect():
        expected[row.doc_id] += tokens_of(row.text)
    assert actual == expected and max(get_sequence_lengths(segments)) == 2_048
    assert pack_documents(create_documents_df(spark, []), path, 1).isEmpty()
