"""Memory retained by a reused Python worker after processing text batches."""

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm import batches, queries, token_ids
from txnrisk.llm.token_ids import TextEncoder


@pytest.fixture(scope="module")
def definition():
    return Path(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def generate_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"Item{number}," for number in range(start, stop))


def test_word_cache_has_low_memory_overhead(definition):
    encoder = TextEncoder(definition)
    word_count = 20_000
    encoder.encode([b"first"])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode([generate_numbered_words(0, word_count).encode()])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 80 * word_count


def test_cache_eviction_preserves_token_ids(definition, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(token_ids, "_MOST_CHUNKS", 2)
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    texts = [
        "",
        " \n",
        *(generate_numbered_words(start, start + 15) for start in range(0, 200, 7)),
        "",
        "Item3,",
    ]
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert len(encoder._words) <= 50


def test_task_releases_memory_before_each_batch_and_on_completion(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(batches, "return_freed_memory", lambda: release_count.add(1))
    identity_col = batches.apply_text_udf(
        lambda texts: texts, "string", F.col("id").cast("string")
    )
    assert [
        row[0] for row in spark.range(0, 3, 1, 1).select(identity_col).collect()
    ] == ["0", "1", "2"]
    assert release_count.value == 2
