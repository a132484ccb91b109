"""SentencePiece encoding: parity with the sentencepiece library and encode/decode round trips."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import create_documents_df, create_edge_case_documents_df
from tests.support import collect_by_key, values
from txnrisk.llm import queries
from txnrisk.llm.piece_model import PieceEncoder, PieceModel
from txnrisk.llm.sentence_pieces import decode_pieces, encode_pieces

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"aeint.,-=▁ \n\t\x00é漢😀\U0010ffff",
        "    ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "...",
        "aaaa",
    ]
)


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


def encode_to_ids(encoder, text):
    return np.frombuffer(encoder.encode(text), np.int32).tolist()


def test_bpe_ids_match_sentencepiece(path):
    encoder = PieceEncoder(Path(path).read_bytes())
    reference = SentencePieceProcessor(model_file=path)

    @given(st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join))
    @settings(max_examples=500, deadline=None, database=None)
    def assert_ids_match(text):
        assert encode_to_ids(encoder, text) == reference.encode(text)

    assert_ids_match()
    for length in range(70):
        assert encode_to_ids(
            encoder, " " * length + "a" + "=" * length
        ) == reference.encode(" " * length + "a" + "=" * length)


def test_unigram_model_selects_highest_scoring_segmentation(path):
    # Reuse the pieces and scores, but patch the model type (serialized after the model name) from BPE to unigram.
    model_bytes = Path(path).read_bytes().replace(b"tok_v0\x18\x02", b"tok_v0\x18\x01")
    model = PieceModel(model_bytes)
    encoder = PieceEncoder(model_bytes)

    def compute_best_score(text):
        prefixes = [
            text[:length]
            for length in range(1, len(text) + 1)
            if text[:length] in model.scores
        ]
        return max(
            (
                model.scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    assert not model.is_bpe
    for text in ("tokenization", "the other one", "überraschend", "a.b,c"):
        pieces = [model.pieces[token_id] for token_id in encode_to_ids(encoder, text)]
        assert "".join(pieces) == f" {text}"
        assert sum(model.scores[piece] for piece in pieces) == compute_best_score(
            f" {text}"
        )


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, path):
    texts = values(
        collect_by_key(queries.read_table(spark, sample_dir, "documents"), "doc_id"),
        "text",
    )
    actual = collect_by_key(queries.sentence_piece_ids(spark, sample_dir), "doc_id")
    reference = SentencePieceProcessor(model_file=path)
    assert values(actual, "ids") == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in actual.values()
    )


def test_edge_case_documents_round_trip(spark, path):
    docs_df = create_edge_case_documents_df(spark)
    decoded_df = decode_pieces(
        encode_pieces(docs_df.withColumn("ids", docs_df.text), path),
        path,
        output="decoded",
    )
    assert decoded_df.columns == [*docs_df.columns, "ids", "decoded"]
    assert [row.decoded for row in decoded_df.collect()] == [
        row.text or "" for row in docs_df.collect()
    ]
    assert decode_pieces(
        encode_pieces(create_documents_df(spark, []), path), path
    ).isEmpty()


def test_decode_skips_null_control_and_out_of_range_ids(spark, path):
    world_id, lead_byte_id = SentencePieceProcessor(model_file=path).piece_to_id(
        ["▁world", "<0xC3>"]
    )
    ids_df = spark.createDataFrame(
        [(None,), ([1, world_id, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [row.text for row in decode_pieces(ids_df, path).collect()] == [
        "",
        "world",
        "�",
    ]
