"""Batch inference for tree ensembles stored as a table with one row per tree."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txnrisk.schema import DOUBLE, MODEL_TREES, struct
from txnrisk.sources.commits import VersionedTable

# About 60 MB. The production model has roughly 15,000 nodes.
MAX_BROADCAST_NODES = 2_000_000
_ROWS_PER_SLICE = 200_000
# These limits keep a row's leaf index within one byte and the bitmasks for 10,000 rows within 40 MB.
_MAX_MASKED_LEVELS = 8
_MOST_MASKED_SPLITS = 32_000


class Tree:
    """A stored decision tree with vectorized traversal over a batch of rows."""

    def __init__(self, record: dict):
        left = np.array(record["left_child"])
        right = np.array(record["right_child"])
        is_leaf = left == -1
        node_ids = np.arange(len(left))
        # Leaves point to themselves, so all rows can advance together until every row has reached a leaf.
        self.children = np.where(is_leaf, node_ids, [right, left]).T.copy()
        self.feature = np.where(is_leaf, 0, record["split_feature"])
        self.threshold = np.array(record["split_value"])
        self.value = np.array(record["node_value"])
        self.depth, level = 0, node_ids[:1]
        while (level := self.children[level[~is_leaf[level]]].ravel()).size:
            self.depth += 1

    def step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the child selected at each node, given the value of its split feature."""
        return self.children.take(2 * nodes + (values < self.threshold.take(nodes)))

    def path(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return each row's decision path as one array of node ids per level, from root to leaf."""
        row_offsets = np.arange(0, matrix.size, matrix.shape[1])
        levels = [np.zeros(len(matrix), dtype=np.intp)]
        for _ in range(self.depth):
            levels.append(
                self.step(
                    levels[-1], matrix.take(row_offsets + self.feature.take(levels[-1]))
                )
            )
        return levels

    def output(self, matrix: np.ndarray) -> np.ndarray:
        """Return the tree's log-odds contribution for each row."""
        return self.value.take(self.path(matrix)[-1])


class Forest:
    """An ordered tree ensemble. Splits shared by several trees are evaluated once, into a bitmask over the rows."""

    def __init__(self, trees: Iterable[Tree]):
        self._trees = list(trees)
        self._splits: dict[tuple[int, float], int] = {}
        self._layouts = [self._layout(tree) for tree in self._trees]

    def __iter__(self) -> Iterator[Tree]:
        return iter(self._trees)

    def __len__(self) -> int:
        return len(self._trees)

    def _layout(self, tree: Tree) -> tuple[list[np.ndarray], np.ndarray] | None:
        """Return per-level split ids and leaf values, indexed by decision path, or None if over the bitmask limits."""
        if (
            tree.depth > _MAX_MASKED_LEVELS
            or len(self._splits) + 2**tree.depth > _MOST_MASKED_SPLITS
        ):
            return None
        nodes, levels = np.zeros(1, np.intp), []
        for _ in range(tree.depth):
            splits = zip(tree.feature[nodes].tolist(), tree.threshold[nodes].tolist())
            levels.append(
                np.array(
                    [
                        self._splits.setdefault(split, len(self._splits))
                        for split in splits
                    ]
                )
            )
            nodes = tree.children[nodes].T.ravel()
        return levels, tree.value[nodes]

    def outputs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's `output` in order. Trees too large for bitmasks fall back to regular traversal."""
        columns = np.ascontiguousarray(matrix.T)
        num_rows = len(matrix)
        root_mask = np.packbits(np.ones((1, num_rows), bool), axis=1)
        goes_left = np.empty((len(self._splits), root_mask.size), np.uint8)
        for (feature, threshold), split_id in self._splits.items():
            goes_left[split_id] = np.packbits(columns[feature] < threshold)
        for tree, layout in zip(self._trees, self._layouts):
            if layout is None:
                yield tree.output(matrix)
                continue
            (levels, leaf_values), node_masks, path_bits, leaf_idx = (
                layout,
                root_mask,
                [],
                np.zeros(num_rows, np.uint8),
            )
            for split_ids in levels:
                left_masks = node_masks & goes_left.take(split_ids, axis=0)
                path_bits.append(np.bitwise_or.reduce(left_masks))
                node_masks = np.concatenate([node_masks ^ left_masks, left_masks])
            for level_bits in reversed(path_bits):
                leaf_idx += leaf_idx
                leaf_idx += np.unpackbits(level_bits, count=num_rows)
            yield leaf_values.take(leaf_idx)


ForestEvaluator = Callable[[Forest, np.ndarray], np.ndarray]


def _evaluate_batches(
    batches: Iterator[pa.RecordBatch], trees: pa.Table, evaluator: ForestEvaluator
) -> Iterator[pa.RecordBatch]:
    """Replace `features` with `outputs`, one model at a time. Rows with null features get null outputs."""
    forests: dict[int, Forest] = {}
    for batch in batches:
        model_ids = pc.if_else(batch["features"].is_valid(), batch["model_id"], None)
        for model_id in model_ids.unique().to_pylist():
            rows = batch.filter(
                model_ids.is_null()
                if model_id is None
                else pc.equal(model_ids, model_id)
            )
            outputs = pa.nulls(len(rows), pa.list_(pa.float64()))
            if model_id is not None:
                if model_id not in forests:
                    model_trees = trees.filter(
                        pc.equal(trees["model_id"], model_id)
                    ).sort_by("boost_round")
                    forests[model_id] = Forest(map(Tree, model_trees.to_pylist()))
                matrix = rows["features"].flatten().to_numpy().reshape(len(rows), -1)
                values = evaluator(forests[model_id], matrix).reshape(len(rows), -1)
                outputs = pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, values.shape[1]), values.ravel()
                )
            yield rows.drop_columns("features").append_column("outputs", outputs)


class StoredModels:
    """Models loaded from a tree table for inference on DataFrames."""

    def __init__(
        self,
        trees: DataFrame,
        newest_only: bool = False,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        sizes = trees.groupBy("model_id").agg(
            F.count("*").alias("trees"), F.sum(F.size("node_value")).alias("nodes")
        )
        models = (
            sizes.orderBy(F.desc("model_id")).take(1)
            if newest_only
            else sizes.collect()
        )
        self.tree_counts = {model.model_id: model.trees for model in models}
        self.trees = (
            trees.filter(F.col("model_id") == self.newest_id) if newest_only else trees
        )
        self.fits_broadcast = (
            sum(model.nodes for model in models) <= max_broadcast_nodes
        )

    def current(self) -> "StoredModels":
        """Return self, since these models never change. Mirrors `ServedModels.current`."""
        return self

    @property
    def newest_id(self) -> int:
        """The highest model id."""
        if not self.tree_counts:
            raise ValueError("There is no stored model")
        return max(self.tree_counts)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.trees.sparkSession.sparkContext.broadcast(self.trees.toArrow())

    def evaluate(self, rows: DataFrame, evaluator: ForestEvaluator) -> DataFrame:
        """Replace each row's `features` array with the `outputs` array of the model matching its `model_id`.

        Trees within the size limit are broadcast to avoid shuffling the rows. Otherwise, the rows are
        hashed into buckets and each model is replicated to the buckets that reference it.
        """
        output_schema = struct(rows.drop("features").schema, outputs=ArrayType(DOUBLE))
        if self.fits_broadcast:
            trees = self._broadcast
            return rows.mapInArrow(
                lambda batches: _evaluate_batches(batches, trees.value, evaluator),
                output_schema,
            )

        def evaluate_bucket(bucket_rows: pa.Table, model_trees: pa.Table) -> pa.Table:
            batches = bucket_rows.drop_columns("slice").to_batches()
            return pa.Table.from_batches(
                _evaluate_batches(batches, model_trees, evaluator)
            )

        num_buckets = max(1, math.ceil(rows.count() / _ROWS_PER_SLICE))
        bucketed = rows.withColumn("slice", F.pmod(F.hash(*rows.columns), num_buckets))
        keys = ["model_id", "slice"]
        # toDF gives the key columns new attribute ids, which cogroup needs to disambiguate its two sides.
        replicas = self.trees.join(
            bucketed.select(*keys).distinct().toDF(*keys), "model_id"
        )
        return (
            bucketed.groupBy(*keys)
            .cogroup(replicas.groupBy(*keys))
            .applyInArrow(evaluate_bucket, output_schema)
        )


class ServedModels:
    """Hot-reloads models from a versioned tree table. A plain Parquet folder also works, but is never reloaded."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)
        self._loaded: dict[str, StoredModels] = {}

    def current(self) -> StoredModels:
        """Return the models from the latest committed version, reloading only when the version changes."""
        folder = self._table.current_folder() or self._table.path
        if folder not in self._loaded:
            self._loaded = {
                folder: StoredModels(
                    self._table.spark.read.schema(MODEL_TREES).parquet(folder)
                )
            }
        return self._loaded[folder]


Models = StoredModels | ServedModels
