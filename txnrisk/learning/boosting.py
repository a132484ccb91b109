"""Gradient boosting over cached blocks of binned rows, using MLlib's loss, split criterion and model format.

Each tree level runs one Spark job that aggregates histograms across partitions; only the aggregates reach the driver.
Histograms are computed for the smaller of two sibling nodes, and the other is derived by subtraction from the parent.
Blocks are persisted once, and each completed tree updates only the separately cached margins (four bytes per row).
Transferring blocks to Python costs as much as aggregating them, so large fits transfer only the margins at each level
and memory-map a local copy of the blocks.
"""

import gc
import json
import math
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache, partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_all
from txnrisk.learning import histograms
from txnrisk.learning.histograms import (
    RANDOM_DRAW_RANGE,
    RESIDUAL,
    ROWS,
    WEIGHT,
    BinnedTree,
    Block,
    TreeLevel,
)
from txnrisk.learning.local_blocks import LocalBlockCache
from txnrisk.learning.sampling import random_draw
from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources.scratch import (
    release_checkpoint,
    create_scratch_dir,
    get_checkpoint_dir,
)

_MOST_SUMS_AT_DRIVER = 64
# Up to this many full blocks per task, transferring them to Python is faster than memory-mapping a local copy.
_MOST_BLOCKS_SENT = 0.25
_MIN_GAIN = 1e-14
# PySpark compresses data cached with MEMORY_AND_DISK, so every job would have to decompress all blocks again.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_NODE_DATA = """
    struct(
        int(id) AS id, prediction, 0D AS impurity, array(weight, residual, 0D) AS impurityStats,
        bigint(rows) AS rawCount, gain, int(left_child) AS leftChild, int(right_child) AS rightChild,
        struct(int(feature) AS featureIndex, array(edge) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
    ) AS nodeData
"""


class BlockGBTClassifier(GBTClassifier):
    """A `GBTClassifier` trained across `tasks` tasks on rows with a `transaction_id`, a weight and a feature array.

    Rows are sampled by ID and all sums are exact, so the model is independent of the input partitioning.
    `featureSubsetStrategy` must be a fraction, and `maxBins` must be at most 256.
    """

    def __init__(self, tasks: int = 2, **params):
        super().__init__(**params)
        self.tasks = tasks

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return fit_models_jointly([(self, dataset)])[0]


class _FitState:
    """Training state for one model: its binned rows, its trees and the current tree's candidate nodes for splitting."""

    def __init__(self, estimator: BlockGBTClassifier, rows: DataFrame):
        training_df = rows.select(
            F.col(estimator.getFeaturesCol()).alias("features"),
            F.col(estimator.getLabelCol()).alias("label"),
            F.col(estimator.getWeightCol()).alias("weight"),
            F.pmod(
                random_draw("boosting", estimator.getSeed()), RANDOM_DRAW_RANGE
            ).alias("draw"),
        )
        self.learner = estimator
        self.edges = histograms.compute_bin_edges(training_df, estimator.getMaxBins())
        self.batches = histograms.build_binned_batches(training_df, self.edges)
        self.trees: list[BinnedTree] = []
        self.wanted: list[int] = []
        self._random = np.random.default_rng(estimator.getSeed() % RANDOM_DRAW_RANGE)

    def begin_tree(self) -> None:
        self.trees.append(BinnedTree(self.learner.getStepSize() if self.trees else 1.0))
        self.wanted, self._sums, self._mixer = (
            [1],
            {},
            int(self._random.integers(RANDOM_DRAW_RANGE)) | 1,
        )

    def level(self) -> TreeLevel:
        estimator = self.learner
        return TreeLevel(
            self.trees[-1],
            self.wanted,
            estimator.getMaxBins(),
            estimator.getSubsamplingRate(),
            self._mixer,
        )

    def grow(self, node_histograms: np.ndarray) -> None:
        """Split the nodes in `self.wanted` using their histograms, and their siblings using histogram subtraction."""
        sums, tree = dict(zip(self.wanted, node_histograms)), self.trees[-1]
        sums |= {
            node ^ 1: self._sums[node // 2] - histogram
            for node, histogram in sums.items()
            if node > 1
        }
        self.wanted, self._sums = [], sums
        for node in sorted(sums):
            cumulative_sums = sums[node].cumsum(axis=1)
            tree.totals[node] = cumulative_sums[0, -1].tolist()
            split, gain = self._best_split(cumulative_sums)
            if gain > _MIN_GAIN and node.bit_length() <= self.learner.getMaxDepth():
                left = cumulative_sums[split]
                right = cumulative_sums[0, -1] - cumulative_sums[split]
                tree.splits[node], tree.gains[node] = split, gain
                tree.totals |= {2 * node: left.tolist(), 2 * node + 1: right.tolist()}
                if node.bit_length() < self.learner.getMaxDepth():
                    self.wanted.append(2 * node + int(right[ROWS] < left[ROWS]))

    def _best_split(self, cumulative_sums: np.ndarray) -> tuple[tuple[int, int], float]:
        """Return the (feature, bin) in a random feature subset that most reduces weighted variance, and its gain."""
        subset_size = math.ceil(
            float(self.learner.getFeatureSubsetStrategy()) * len(cumulative_sums)
        )
        features = np.sort(self._random.permutation(len(cumulative_sums))[:subset_size])
        totals = cumulative_sums[0, -1]
        left, right = (
            np.moveaxis(side, -1, 0)
            for side in (cumulative_sums[features], totals - cumulative_sums[features])
        )
        weight_product = left[WEIGHT] * right[WEIGHT]
        is_valid = (
            np.minimum(left[ROWS], right[ROWS]) >= self.learner.getMinInstancesPerNode()
        ) & (weight_product > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left[RESIDUAL] / left[WEIGHT] - right[RESIDUAL] / right[WEIGHT]
            gains = np.where(
                is_valid, weight_product * (mean_diff / totals[WEIGHT]) ** 2, 0
            )
        subset_index, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return (int(features[subset_index]), int(split_bin)), float(
            gains[subset_index, split_bin]
        )

    def _nodes(self) -> Iterator[dict]:
        for tree_id, tree in enumerate(self.trees):
            node_ids = {
                node: node_id for node_id, node in enumerate(sorted(tree.totals))
            }
            for node, node_id in node_ids.items():
                feature, split_bin = tree.splits.get(node, (-1, None))
                yield dict(zip(("rows", "weight", "residual"), tree.totals[node])) | {
                    "tree": tree_id,
                    "id": node_id,
                    "prediction": tree.value(node),
                    "gain": tree.gains.get(node, -1.0),
                    "left_child": node_ids.get(2 * node, -1),
                    "right_child": node_ids.get(2 * node + 1, -1),
                    "feature": feature,
                    "edge": (
                        0.0 if split_bin is None else self.edges[feature][split_bin]
                    ),
                }

    def model(self, spark: SparkSession) -> GBTClassificationModel:
        """Convert the trees to an MLlib model, which can only be built by loading files in MLlib's storage format."""
        params = {
            param.name: value for param, value in self.learner.extractParamMap().items()
        }
        base_metadata = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": self.learner.uid,
            "defaultParamMap": {},
        }
        tree_metadata = base_metadata | {
            "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
            "paramMap": {},
        }
        model_metadata = base_metadata | {
            "class": "org.apache.spark.ml.classification.GBTClassificationModel",
            "paramMap": params,
        }
        dimensions = {"numFeatures": len(self.edges), "numTrees": len(self.trees)}
        model_dir = create_scratch_dir(spark, "model")
        files.write_text(
            spark,
            f"{model_dir}/metadata/part-00000",
            json.dumps(model_metadata | dimensions),
        )
        trees = pa.table(
            {
                "tree": range(len(self.trees)),
                "weight": [tree.weight for tree in self.trees],
            }
        )
        trees = spark.createDataFrame(trees).select(
            F.col("tree").cast("int"), F.lit(json.dumps(tree_metadata)), "weight"
        )
        trees.toDF("_1", "_2", "_3").coalesce(1).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        nodes_df = spark.createDataFrame(pa.Table.from_pylist(list(self._nodes())))
        nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA).coalesce(
            1
        ).write.parquet(f"{model_dir}/data")
        model = GBTClassificationModel.load(model_dir)
        files.remove_temporary_folder(spark, model_dir)
        return model


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from Spark's per-task garbage collection; scanning them takes as long as a tree level."""
    gc.collect()
    gc.freeze()


def _compute_task_histograms(
    levels: Mapping[int, TreeLevel], pairs: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    _freeze_loaded_modules()
    for fit_id, fit_pairs in groupby(pairs, lambda pair: pair[0].fit):
        if fit_id in levels:
            yield fit_id, levels[fit_id].histograms(fit_pairs)


def _compute_local_histograms(
    local: LocalBlockCache,
    levels: Mapping[int, TreeLevel],
    partition: int,
    margins: Iterable,
) -> Iterable[tuple]:
    """Compute histograms per fit from locally cached blocks. On a cache miss, return `~partition` as the fit ID."""
    margins = list(margins)
    blocks = local.read(partition)
    return (
        [(~partition, 0)]
        if blocks is None
        else _compute_task_histograms(levels, zip(blocks, margins, strict=True))
    )


def _level_sums(
    blocks: RDD,
    margins: RDD,
    local: LocalBlockCache | None,
    levels: Mapping[int, TreeLevel],
    tasks: int,
) -> dict[int, np.ndarray]:
    if local:
        partial_sums = margins.mapPartitionsWithIndex(
            partial(_compute_local_histograms, local, levels)
        )
    else:
        partial_sums = blocks.zip(margins).mapPartitions(
            partial(_compute_task_histograms, levels)
        )
    if tasks > _MOST_SUMS_AT_DRIVER:
        fan_in = math.isqrt(tasks)
        keyed_sums = partial_sums.mapPartitionsWithIndex(
            lambda partition, results: (
                ((fit_id, partition // fan_in), histogram)
                for fit_id, histogram in results
            )
        )
        partial_sums = keyed_sums.reduceByKey(np.add, fan_in).map(
            lambda kv: (kv[0][0], kv[1])
        )
    results, sums = partial_sums.collect(), {}
    if uncached_partitions := [~fit_id for fit_id, _ in results if fit_id < 0]:
        results += blocks.context.runJob(
            blocks.zip(margins),
            partial(_compute_task_histograms, levels),
            uncached_partitions,
        )
    for fit_id, histogram in results:
        if fit_id >= 0:
            sums[fit_id] = sums.get(fit_id, 0) + histogram
    return sums


def _update_margins(
    trees: Mapping[int, BinnedTree], pair: tuple[Block, np.ndarray | None]
) -> np.ndarray | None:
    block, margins = pair
    return (
        block.margins_after(trees[block.fit], margins) if block.fit in trees else None
    )


def _unbatch_rdd(rdd: RDD) -> RDD:
    """Serialize each element separately; otherwise `zip` would pass batched records through Python to rebatch them."""
    return rdd._reserialize(CPickleSerializer())


def _iter_boosting_rounds(
    blocks: RDD, fits: Sequence[_FitState], local: LocalBlockCache
) -> Generator[tuple, None, None]:
    """Start the next tree of each unfinished fit, and yield the blocks and their margins from all previous trees.

    Checkpointing the blocks fixes their row order, which the margins depend on. Margins are checkpointed periodically
    to truncate the lineage, so executor loss only recomputes a few trees' margins and does not affect the result.
    The executor that computes a partition's margins also caches its blocks in `local`, so tasks co-located with the
    margins get a cache hit. The third yielded value is that cache, or None if transferring the blocks is cheaper.
    """
    blocks = _unbatch_rdd(blocks)
    cached_margins = []
    checkpointed_margins = []
    try:
        blocks.checkpoint()
        row_count = blocks.map(lambda block: len(block.sign)).sum()
        use_local_cache = (
            row_count / histograms.ROWS_PER_BLOCK
            > _MOST_BLOCKS_SENT * blocks.getNumPartitions()
        )
        # Populate the cache from the checkpoint to guarantee the same row order.
        margins = (
            blocks.persist(_STORAGE_LEVEL)
            .map(lambda block: (block, None))
            .mapPartitionsWithIndex(local.keeping)
            .values()
        )
        for iteration in count():
            active_fits = {
                fit_id: fit
                for fit_id, fit in enumerate(fits)
                if iteration < fit.learner.getMaxIter()
            }
            if not active_fits:
                break
            cached_margins.append(
                margins := _unbatch_rdd(margins).persist(_STORAGE_LEVEL)
            )
            if (iteration + 1) % fits[0].learner.getCheckpointInterval() == 0:
                margins.checkpoint()
                checkpointed_margins.append(margins)
            for fit in active_fits.values():
                fit.begin_tree()
            yield blocks, margins, local if use_local_cache else None
            if len(cached_margins) > 1:
                cached_margins.pop(0).unpersist()
            if len(checkpointed_margins) > 1:
                release_checkpoint(blocks.context, checkpointed_margins.pop(0).id())
            pairs = blocks.zip(margins).mapPartitionsWithIndex(local.keeping)
            margins = pairs.map(
                partial(
                    _update_margins,
                    {fit_id: fit.trees[-1] for fit_id, fit in active_fits.items()},
                )
            )
        for rdd in cached_margins:
            rdd.mapPartitionsWithIndex(local.dropping).count()
    finally:
        for stored_rdd in (blocks, *cached_margins):
            stored_rdd.unpersist()
        for stored_rdd in (blocks, *checkpointed_margins):
            release_checkpoint(stored_rdd.context, stored_rdd.id())


def fit_models_jointly(
    training_inputs: Sequence[tuple[BlockGBTClassifier, DataFrame]],
) -> list[GBTClassificationModel]:
    """Fit one model per (estimator, DataFrame) pair, sharing each tree level's Spark job across all models."""
    spark = training_inputs[0][1].sparkSession
    get_checkpoint_dir(spark)
    fits = run_concurrently(spark, lambda args: _FitState(*args), training_inputs)
    requested_tasks = [fit.learner.tasks for fit in fits]
    tasks = max(
        *requested_tasks,
        min(sum(requested_tasks), spark.sparkContext.defaultParallelism),
    )
    round_robin_index = (
        F.monotonically_increasing_id() % RANDOM_DRAW_RANGE + F.spark_partition_id()
    ) % tasks
    batches_df = union_all(
        fit.batches.withColumns({"fit": F.lit(fit_id), "turn": round_robin_index})
        for fit_id, fit in enumerate(fits)
    )
    partitioned_df = batches_df.repartitionById(
        tasks, F.expr(f"int((fit * {tasks} + turn) div {len(fits)})")
    )
    local = LocalBlockCache([histograms.Bundles.of(fit.edges) for fit in fits])
    as_blocks = partial(histograms.as_blocks, local.bundles)
    with closing(
        _iter_boosting_rounds(
            partitioned_df.sortWithinPartitions("fit").rdd.mapPartitions(as_blocks),
            fits,
            local,
        )
    ) as rounds:
        for blocks, margins, block_cache in rounds:
            while levels := {
                fit_id: fit.level() for fit_id, fit in enumerate(fits) if fit.wanted
            }:
                for fit_id, sums in _level_sums(
                    blocks, margins, block_cache, levels, tasks
                ).items():
                    fits[fit_id].grow(sums)
    return run_concurrently(spark, lambda fit: fit.model(spark), fits)
