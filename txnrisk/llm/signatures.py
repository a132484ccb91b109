"""Word shingling and b-bit MinHash signatures for multi-index Hamming search.

Based on Li and Koenig, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MAX_SYMBOLS = 192
_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's `width`-word shingles.

    A text with fewer than `width` words has one shingle, and a text with no words has none. Words are split on
    ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = _mix_hashes(shingles) + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout of `chunks` x `chunk_symbols` MinHash values, each truncated to a symbol of `bits` bits.

    The Hamming distance between two signatures is the number of symbols that differ. If it is at most `radius`,
    then by the pigeonhole principle some chunk differs in at most `chunk_errors` symbols.
    """

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_symbols <= 8
            and 0 < self.bits <= 8
        ):
            raise ValueError(
                "A chunk holds up to 8 symbols of up to 8 bits, and more symbols than errors"
            )

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-5
    ) -> "SignatureScheme":
        """Return the most selective scheme whose false negative rate at `threshold` is at most `miss_rate`."""
        for chunk_symbols in range(8, 1, -1):
            for chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (scheme := cls(chunks, chunk_symbols)).miss_rate(
                    threshold
                ) <= miss_rate:
                    return scheme
        raise ValueError(
            f"A similarity of {threshold} is too low to search for by signature distance"
        )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures more than `radius` apart."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.symbols
        tail_distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in tail_distances
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(str(idx), self.seed) >> 32 | 1
            for idx in range(self.symbols)
        ]
        return np.array(multipliers, np.uint32)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's signature as one 64-bit integer per chunk, with one symbol per low-order byte."""
        values = (_mix_hashes(shingles) >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(self.symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                self._multipliers, values[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        packed = np.zeros((self.chunks, 8), np.uint8)
        symbols = _mix_hashes(min_hashes.astype(np.uint64)) >> np.uint64(64 - self.bits)
        packed[:, : self.chunk_symbols] = symbols.reshape(self.chunks, -1)
        return packed.view("<i8").ravel()

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of `left` and `right` signatures that are within `radius`."""
        distances = np.empty((len(left), len(right)), np.uint16)
        step = _PAIR_BATCH_SIZE // (len(right) + 1) + 1
        for start in range(0, len(left), step):
            mismatches = left[start : start + step, None].view(np.uint8) != right.view(
                np.uint8
            )
            np.bitwise_count(mismatches.view(np.uint64)).sum(
                axis=2, out=distances[start : start + step]
            )
        return distances <= self.radius

    @cached_property
    def _masks(self) -> np.ndarray:
        """Bitmasks that zero out each combination of `chunk_errors` symbol positions in a chunk."""
        errors = combinations(range(self.chunk_symbols), self.chunk_errors)
        return (
            np.uint8(
                [
                    [0 if pos in ignored else 255 for pos in range(8)]
                    for ignored in errors
                ]
            )
            .view("<i8")
            .ravel()
        )

    @property
    def tables(self) -> int:
        """The number of hash tables, one per chunk and mask. A signature has one bucket in each."""
        return self.chunks * len(self._masks)

    def bucket_entries(self, signatures_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `bucket` for each `signature` and hash table. `bucket % tables` is the table index."""
        table_expr = f"chunk * {len(self._masks)} + choice"
        return (
            signatures_df.select(
                "doc_id", F.posexplode("signature").alias("chunk", "symbols")
            )
            .select(
                "*", F.posexplode(F.lit(self._masks.tolist())).alias("choice", "mask")
            )
            .withColumn(
                "hashed",
                F.expr(
                    "shiftrightunsigned(xxhash64(chunk, choice, symbols & mask), 2)"
                ),
            )
            .selectExpr(
                "doc_id", f"hashed - hashed % {self.tables} + {table_expr} AS bucket"
            )
        )

    def first_meeting_in(
        self, bucket: int, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the `pairs` of row indices, one per column, whose signatures do not collide in an earlier table."""
        for chunk, start in enumerate(
            range(0, table_idx := bucket % self.tables, len(self._masks))
        ):
            left, right = signatures[pairs, chunk]
            pairs = pairs[
                :, ((left ^ right) & self._masks[: table_idx - start, None]).all(axis=0)
            ]
            if not pairs.size:
                break
        return pairs
