"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing."""

import bisect
import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import WorkerSingleton, as_bytes, return_freed_memory
from txnrisk.llm.columns import sanitize_text
from txnrisk.llm.token_ids import TextEncoder
from txnrisk.operators.running import one_task_per_block

_SEQUENCES_PER_SHARD = 2**32
_MIN_SPLIT_TOKENS = 32
# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_BYTES_PER_ROW = 64

Window = tuple[int, list[int]]


def balanced_partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Balance items across `num_windows` windows and return the non-empty ones as (load, items), by ascending load.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum
    and minimum load are merged, pairing high-load with low-load windows, until one remains. Empty windows are
    not stored, so the cost of a merge is proportional to the size of the smaller partition.
    """
    partitions = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, merged = sorted((first, second), key=len)
        num_pairs = max(0, len(smaller) + len(merged) - num_windows)
        pairs = zip(merged[:num_pairs], reversed(smaller[:num_pairs]))
        del merged[:num_pairs]
        for window in [
            (left[0] + right[0], left[1] + right[1]) for left, right in pairs
        ] + smaller[num_pairs:]:
            bisect.insort(merged, window, key=itemgetter(0))
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(partitions, (min_load - merged[-1][0], partition_id, merged))
    return partitions[0][2] if partitions else []


def pack_sizes(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into windows, starting from the minimum possible window count and adding one until none overflows."""
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than a window")
    num_windows = math.ceil(sum(sizes) / capacity)
    while (windows := balanced_partition(sizes, num_windows)) and windows[-1][
        0
    ] > capacity:
        num_windows += 1
    return windows


def piece_lengths(num_tokens: int, capacity: int, keep_whole: int) -> list[int]:
    """Return a document's chunk lengths: one chunk up to `keep_whole` tokens, else full windows and a split remainder.

    The remainder is split into decreasing powers of two. This preserves a long context for most of its tokens,
    while the short chunks let the differencing algorithm balance the windows.
    """
    if num_tokens <= keep_whole:
        return [num_tokens]
    lengths = [capacity] * (num_tokens // capacity)
    remainder = num_tokens % capacity
    while remainder:
        lengths.append(
            1 << remainder.bit_length() - 1
            if remainder >= 2 * _MIN_SPLIT_TOKENS
            else remainder
        )
        remainder -= lengths[-1]
    return lengths


def _pack_shard(
    shard: pa.Table, encoder: TextEncoder, eos_id: int, capacity: int, keep_whole: int
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    documents = [
        np.append(ids, eos_id).astype("<u4")
        for ids in encoder.encode(as_bytes(shard["text"]))
    ]
    splits = [piece_lengths(len(ids), capacity, keep_whole) for ids in documents]
    rows = np.repeat(np.arange(len(splits)), list(map(len, splits)))
    lengths = np.concatenate(splits)
    token_counts = np.array(list(map(len, documents)))
    starts = (
        np.cumsum(lengths) - lengths - (np.cumsum(token_counts) - token_counts)[rows]
    )

    partial_chunks = np.flatnonzero(lengths < capacity)
    windows = [
        partial_chunks[sorted(items)]
        for _, items in pack_sizes(lengths[partial_chunks].tolist(), capacity)
    ]
    sequence_ids = len(windows) + np.cumsum(lengths == capacity) - 1
    offsets = np.zeros_like(lengths)
    for sequence_id, chunks in enumerate(windows):
        sequence_ids[chunks], offsets[chunks] = (
            sequence_id,
            np.cumsum(lengths[chunks]) - lengths[chunks],
        )
    ids = (
        documents[row][start : start + length].tobytes()
        for row, start, length in zip(rows, starts, lengths)
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "sequence_id": shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
            + sequence_ids,
            "offset": offsets,
            "ids": pa.array(ids, pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    keep_whole: int | None = None,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack its chunks into sequences of at most `capacity` tokens.

    Each output row is one chunk: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian unsigned 32-bit integers, which
    data loaders can memory-map. Sequence ids are unique but not consecutive.

    Documents of up to `keep_whole` tokens are never split. The default of half a sequence leaves about 0.5%
    padding, and a full sequence about 2.5%.

    Documents are hash-partitioned into shards of about `shard_bytes` of text, which are packed in parallel after
    one shuffle. The result depends only on the input rows, not on the cluster. The tokenizer file is read on
    the driver and broadcast.

    Null or empty text becomes the single token `eos_id`. Duplicate rows and rows with a null id are packed like
    any other. Empty input returns an empty result, and columns other than `doc_id` and `text` are ignored.
    """
    keep_whole = capacity // 2 if keep_whole is None else keep_whole
    if capacity < max(keep_whole, 1):
        raise ValueError(
            "A sequence must hold a token, and any document that is kept whole"
        )
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        encoder = WorkerSingleton(docs.sparkSession, TextEncoder, tokenizer_file.read())
    total_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 1
    )
    shard_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(total_bytes / shard_bytes))
    ).cast("int")
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "shard", shard_id
    )

    def pack(shard: pa.Table) -> pa.Table:
        chunks = _pack_shard(shard, encoder.get(), eos_id, capacity, keep_whole)
        return_freed_memory()
        return chunks

    numeric_fields = (
        "start long, length long, doc_tokens long, sequence_id long, offset long"
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {numeric_fields}, ids binary"
    return (
        one_task_per_block(texts, "shard").groupBy("shard").applyInArrow(pack, schema)
    )
