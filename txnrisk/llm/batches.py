"""Utilities for running Python UDFs over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
_BYTES_PER_ROW = 64


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about `SLICE_BYTES` that cover the array without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def return_freed_memory() -> None:
    """Release unused memory held by the Arrow and C library allocators back to the OS.

    Workers are reused and the allocators do not share freed memory, so peak usage would otherwise add up across jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text` and `extra_cols`, producing a column of `return_type`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            return_freed_memory()
            columns = batch.flatten()
            for row_slice in iter_text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        return_freed_memory()

    return F.arrow_udf(process_batches, return_type)(F.struct(text, *extra_cols))


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Flatten an array of any shape and split it into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values.ravel()
    )


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks.

    The data must be plain values of bounded size. If a worker is lost, its replacement rebuilds the object.
    """

    def __init__(self, spark: SparkSession, build: Callable, *data: object):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


class BoundedCache(dict):
    """A memoization cache of at most `capacity` entries, where a hit costs a plain dict lookup.

    A full cache evicts its newer half: frequent words appear early, so the older half has a higher hit rate.
    """

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(len(self) - self._capacity // 2):
                self.popitem()
        self[key] = value
        return value
