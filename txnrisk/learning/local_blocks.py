"""Executor-local disk cache of training blocks, which tasks memory-map instead of fetching from Spark."""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa

from txnrisk.learning.histograms import Block, Bundles

_ARRAY_TYPES = {
    "codes": pa.uint16(),
    "sign": pa.int8(),
    "weight": pa.float32(),
    "draw": pa.uint32(),
    "planes": pa.uint8(),
}
_BLOCK_SCHEMA = pa.schema(
    {"fit": pa.int64()}
    | {name: pa.list_(dtype) for name, dtype in _ARRAY_TYPES.items()}
)


@dataclass(frozen=True)
class LocalBlockCache:
    """Caches blocks as one Arrow file per partition in Spark's local directories. `bundles` is indexed by fit.

    The cache is best-effort: a task may run on an executor without the file and must then get the blocks from Spark.
    """

    bundles: Sequence[Bundles]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _path(self, partition_id: int) -> Path:
        local_dirs = os.environ["SPARK_LOCAL_DIRS"].split(",")
        return Path(
            local_dirs[partition_id % len(local_dirs)],
            f"txnrisk-blocks-{self.name}-{partition_id}.arrow",
        )

    def keeping(self, partition_id: int, pairs: Iterable[tuple]) -> Iterator[tuple]:
        """Yield (block, margins) pairs unchanged, caching the blocks unless this executor already has them."""
        path = self._path(partition_id)
        if path.exists():
            yield from pairs
            return
        temp_path = path.with_suffix(f".{uuid.uuid4().hex}")
        with pa.OSFile(str(temp_path), "wb") as file, pa.ipc.new_stream(
            file, _BLOCK_SCHEMA
        ) as writer:
            for block, margins in pairs:
                block_with_codes = block.with_codes()
                arrays = (
                    getattr(block_with_codes, name).ravel() for name in _ARRAY_TYPES
                )
                list_arrays = (
                    pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
                )
                writer.write(
                    pa.record_batch([[block.fit], *list_arrays], _BLOCK_SCHEMA)
                )
                yield block, margins
        temp_path.replace(path)

    def read(self, partition_id: int) -> Iterator[Block] | None:
        """Return the partition's blocks in their original order, or None on a cache miss."""
        try:
            return map(
                self._block,
                pa.ipc.open_stream(pa.memory_map(str(self._path(partition_id)))),
            )
        except FileNotFoundError:
            return None

    def _block(self, batch: pa.RecordBatch) -> Block:
        codes, sign, weight, draw, planes = (
            batch[name].values.to_numpy() for name in _ARRAY_TYPES
        )
        fit = batch["fit"][0].as_py()
        planes = planes.reshape(-1, (len(sign) + 7) // 8)
        return Block(
            fit,
            self.bundles[fit],
            codes.reshape(-1, len(sign)),
            sign,
            weight,
            draw,
            planes,
        )

    def dropping(self, partition_id: int, items: Iterable) -> Iterable:
        """Evict this executor's copy and return `items` unchanged. Spark deletes other copies on executor shutdown."""
        self._path(partition_id).unlink(missing_ok=True)
        return items
