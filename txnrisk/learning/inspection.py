"""Model explainability and diagnostics: reason codes, metrics by tree count and week, and feature importance."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc
from txnrisk.functions.numeric import EPSILON, round_for_comparison
from txnrisk.learning.forest import Forest, StoredModels, Tree
from txnrisk.learning.margin_quality import MARGIN_DIGITS, compute_margin_metrics
from txnrisk.learning.metrics import evaluate_scores, roc_auc
from txnrisk.learning.sampling import SEED, random_draw
from txnrisk.learning.scoring import score_with_latest_model
from txnrisk.operators.feature_checks import (
    feature_array,
    feature_name,
    filter_labelled,
)
from txnrisk.schema import FEATURES, LABEL
from txnrisk.session import shuffle_partitions
from txnrisk.sources.scratch import materialize

_ROWS_PER_CYCLE = 4_096
_CYCLES_PER_TASK = 64


def _compute_contributions(forest: Iterable[Tree], matrix: np.ndarray) -> np.ndarray:
    """Compute per-row feature contributions by summing the change in log-odds at each split on the feature."""
    contributions = np.zeros(matrix.shape)
    row_indices = np.arange(len(matrix))
    for tree in forest:
        path = tree.path(matrix)
        for parent, child in zip(path, path[1:]):
            contributions[row_indices, tree.feature[parent]] += (
                tree.value[child] - tree.value[parent]
            )
    return contributions


def compute_reason_codes(
    gold: DataFrame, models: StoredModels, top_k: int = 3
) -> DataFrame:
    """Return the features with the largest positive contributions for each transaction the latest model flags."""
    flagged = (
        score_with_latest_model(
            gold.withColumn("inputs", feature_array()),
            models,
            "transaction_id",
            "inputs",
        )
        .filter(F.col("prediction") == 1)
        .select("transaction_id", "model_id", F.col("inputs").alias("features"))
    )
    contributions = F.transform(
        "outputs",
        lambda contribution, position: F.struct(
            -F.round(contribution, MARGIN_DIGITS),
            position.alias("feature"),
            contribution.alias("contribution"),
        ),
    )
    top_reasons = F.slice(
        F.sort_array(F.filter(contributions, lambda x: x["contribution"] > EPSILON)),
        1,
        top_k,
    )
    return (
        models.evaluate(flagged, _compute_contributions)
        .select("transaction_id", F.posexplode(top_reasons).alias("place", "credit"))
        .select(
            "transaction_id",
            (F.col("place") + 1).alias("reason_rank"),
            feature_name("credit.feature").alias("feature"),
            "credit.contribution",
        )
    )


def evaluate_by_tree_count(
    gold: DataFrame, models: StoredModels, interval: int = 50
) -> DataFrame:
    """Compute each model's ROC AUC and log loss at its first tree, every `interval` trees after that, and its last."""

    def compute_staged_margins(forest: Forest, matrix: np.ndarray) -> np.ndarray:
        margin, stages = 0.0, []
        for tree_idx, output in enumerate(forest.outputs(matrix)):
            margin = margin + output
            if tree_idx % interval == 0 or tree_idx == len(forest) - 1:
                stages.append(margin)
        return np.column_stack(stages)

    model_ids = F.lit(list(models.tree_counts)).cast("array<long>")
    tree_count = F.map_from_arrays(model_ids, F.lit(list(models.tree_counts.values())))[
        F.col("model_id")
    ]

    def apply_models(df: DataFrame, _: int) -> DataFrame:
        model_inputs = df.select(
            LABEL,
            F.explode(model_ids).alias("model_id"),
            feature_array().alias("features"),
        )
        return models.evaluate(model_inputs, compute_staged_margins)

    labelled = materialize(filter_labelled(gold).select(LABEL, *FEATURES), "features")
    n_trees = F.least(F.col("position") * interval + 1, tree_count).alias("n_trees")
    return compute_margin_metrics(labelled, apply_models).select(
        "model_id", n_trees, "scored_rows", "roc_auc", "log_loss"
    )


def evaluate_by_week(gold: DataFrame, models: StoredModels) -> DataFrame:
    """Compute the latest model's eight metrics on each week's labelled transactions. Weeks start on Monday."""
    labelled = filter_labelled(gold).withColumn(
        "week_start", F.trunc(utc.date("timestamp"), "week")
    )
    scored = score_with_latest_model(
        labelled, models, "week_start", LABEL
    ).withColumnRenamed("probability", "score")
    return evaluate_scores(scored, ["model_id", "week_start"])


def margins_with_swaps(forest: Iterable[Tree], pairs: np.ndarray) -> np.ndarray:
    """Return each row's margins with one feature permuted at a time, followed by its baseline margin.

    Each row of `pairs` holds the original features, then the permuted ones. A permuted value can only change
    the leaf if it changes the decision path, so only those rows are traversed again, from where they diverge.
    """
    original, permuted = (np.ascontiguousarray(half) for half in np.hsplit(pairs, 2))
    row_offsets = np.arange(0, original.size, original.shape[1])
    margin = np.zeros(len(original))
    deltas = np.zeros(original.size)
    for tree in forest:
        path = tree.path(original)
        has_diverged = np.zeros(original.size, dtype=bool)
        output = tree.value.take(path[-1])
        margin += output
        for level, parents in enumerate(path[:-1], start=1):
            flat_idx = row_offsets + tree.feature.take(parents)
            nodes = tree.step(parents, permuted.take(flat_idx))
            diverging = np.flatnonzero(
                (nodes != path[level]) & ~has_diverged.take(flat_idx)
            )
            offsets = row_offsets.take(diverging)
            swap_idx = flat_idx.take(diverging)
            nodes = nodes.take(diverging)
            for _ in range(level, tree.depth):
                flat_idx = offsets + tree.feature.take(nodes)
                nodes = tree.step(
                    nodes,
                    np.where(
                        flat_idx == swap_idx,
                        permuted.take(flat_idx),
                        original.take(flat_idx),
                    ),
                )
            has_diverged[swap_idx] = True
            deltas[swap_idx] += tree.value.take(nodes) - output.take(diverging)
    return np.column_stack([margin[:, None] + deltas.reshape(original.shape), margin])


def compute_permutation_importance(
    gold: DataFrame, models: StoredModels, seed: int = SEED
) -> DataFrame:
    """Compute the drop in the latest model's ROC AUC when each feature is permuted across all labelled rows.

    Rows are assigned to random cycles, and each takes its permuted value from the next row in its
    cycle. Every value is used exactly once, and the permutation is deterministic for a given seed.
    """
    draw = random_draw("permutation", seed)
    model_id = F.lit(models.newest_id).cast("long").alias("model_id")

    def compute_permuted_margins(df: DataFrame, row_count: int) -> DataFrame:
        num_cycles = max(1, math.ceil(row_count / _ROWS_PER_CYCLE))
        num_tasks = max(
            min(num_cycles, shuffle_partitions(df.sparkSession)),
            math.ceil(num_cycles / _CYCLES_PER_TASK),
        )
        partitioned = df.withColumn(
            "cycle", F.pmod(draw, num_cycles).cast("int")
        ).repartitionById(num_tasks, "cycle")
        cycle_window = Window.partitionBy("cycle").orderBy(draw, "transaction_id")
        permuted = F.coalesce(
            F.lead("own").over(cycle_window), F.first("own").over(cycle_window)
        )
        pairs = partitioned.select(
            LABEL, model_id, F.concat("own", permuted).alias("features")
        )
        return models.evaluate(pairs, margins_with_swaps)

    labelled = filter_labelled(gold).select(
        "transaction_id", LABEL, feature_array().alias("own")
    )
    model_window = Window.partitionBy("model_id")
    is_baseline = F.col("position") == len(FEATURES)
    return (
        compute_margin_metrics(labelled, compute_permuted_margins)
        .withColumn(
            "baseline_auc",
            F.max(F.when(is_baseline, F.col("roc_auc"))).over(model_window),
        )
        .filter(~is_baseline)
        .withColumn("auc_drop", F.col("baseline_auc") - F.col("roc_auc"))
        .select(
            feature_name("position").alias("feature"),
            "model_id",
            "scored_rows",
            "baseline_auc",
            F.col("roc_auc").alias("shuffled_auc"),
            "auc_drop",
            F.row_number()
            .over(model_window.orderBy(F.desc("auc_drop"), "position"))
            .alias("importance_rank"),
        )
    )


def screen_features_by_auc(gold: DataFrame, digits: int = 6) -> DataFrame:
    """Compute each feature's univariate AUC. Near 1 suggests label leakage; near 0.5, an uninformative feature."""
    values = filter_labelled(gold).select(
        LABEL, F.posexplode(feature_array()).alias("position", "value")
    )
    return roc_auc(
        values.withColumn("score", round_for_comparison("value", digits)), ["position"]
    ).select(
        feature_name("position").alias("feature"),
        "fraud_rows",
        "legit_rows",
        F.col("roc_auc").alias("auc"),
    )
