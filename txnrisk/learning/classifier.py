"""Training and scoring for the class-weighted gradient-boosted classifier, backed by an MLlib model."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numeric import zero_if_missing
from txnrisk.learning.boosting import BlockGBTClassifier, fit_models_jointly
from txnrisk.learning.forest import Forest, Tree
from txnrisk.learning.metrics import DECISION_THRESHOLD, METRIC_DIGITS, is_flagged
from txnrisk.learning.sampling import SEED, TEST_SIZE
from txnrisk.learning.scoring import margins
from txnrisk.operators.feature_checks import feature_array, filter_labelled
from txnrisk.schema import FEATURES, LABEL

# Boosting runs one job per tree level, so tasks must be large enough to amortize the scheduling overhead.
_MIN_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 2_000_000
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) (?:<= )?(.+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Settings:
    """Model training and evaluation settings. The defaults match the daily production run."""

    max_depth: int = 6
    n_trees: int = 200
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample: float = 0.8
    fraud_weight: float = 10.0
    # Leaf values are not regularized, so without a minimum size, leaves overfit to individual fraud cases.
    min_leaf_rows: int = 30
    test_size: float = TEST_SIZE
    seed: int = SEED
    # Controls training parallelism only; it does not affect the fitted model.
    tasks: int = 8

    def __post_init__(self) -> None:
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.subsample, self.colsample)
        ):
            raise ValueError(
                "The learning rate and the sampled shares must be above 0 and at most 1"
            )
        if (
            min(self.n_trees, self.min_leaf_rows) < 1
            or min(self.max_depth, self.fraud_weight) < 0
        ):
            raise ValueError(
                "Trees and leaf rows must be positive, and depth and fraud weight not negative"
            )


def _parse_tree_debug_string(listing: str, weight: float) -> Tree:
    """Parse a tree from its MLlib debug string, which lists the nodes in preorder at full precision.

    MLlib's trees sum to half the log-odds and branch left on equality, so leaf values are doubled and
    thresholds are increased to the next representable float.
    """
    features, thresholds, values = zip(*_DEBUG_NODE_PATTERN.findall(listing))
    left = [-1] * len(values)
    right = [-1] * len(values)
    parent_stack = []
    for node, feature in enumerate(features):
        if feature:
            left[node] = node + 1
            parent_stack.append(node)
        elif parent_stack:
            right[parent_stack.pop()] = node + 1
    return Tree(
        {
            "split_feature": [int(feature or -1) for feature in features],
            "split_value": [
                math.nextafter(float(threshold or 0), math.inf)
                for threshold in thresholds
            ],
            "left_child": left,
            "right_child": right,
            "node_value": [float(value or 0) * weight * 2 for value in values],
        }
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its input signature (the ordered feature names)."""

    model: GBTClassificationModel
    features: tuple[str, ...]

    @cached_property
    def forest(self) -> Forest:
        """The model's trees as a `Forest` for batch scoring, since MLlib traverses them one row at a time."""
        return Forest(
            map(
                _parse_tree_debug_string,
                self.model.toDebugString.split("  Tree ")[1:],
                self.model.treeWeights,
            )
        )


def require_columns(rows: DataFrame, names: Sequence[str]) -> None:
    """Raise `ValueError` if any required column is missing."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise ValueError(f"The input lacks the columns {', '.join(missing)}")


def prepare_features(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast the features to double and replace null and NaN with 0. The label is never imputed."""
    require_columns(rows, [*features, LABEL])
    return rows.withColumns({name: F.expr(zero_if_missing(name)) for name in features})


def with_class_weights(
    rows: DataFrame, fraud_weight: float = Settings.fraud_weight
) -> DataFrame:
    """Add a `weight` column that upweights fraud rows to offset class imbalance."""
    return rows.withColumn(
        "weight", F.when(F.col(LABEL) == 1, float(fraud_weight)).otherwise(1.0)
    )


def training_matrix(
    gold: DataFrame, fraud_weight: float = Settings.fraud_weight
) -> DataFrame:
    """Build the model input from the labelled rows: transaction ID, imputed features, label and weight."""
    return with_class_weights(
        filter_labelled(prepare_features(gold)).select(
            "transaction_id", *FEATURES, LABEL
        ),
        fraud_weight,
    )


def choose_training_task_count(
    row_count: int, settings: Settings, cores: int = 1
) -> int:
    """Return the training task count: `settings.tasks`, adjusted for the rows-per-task limits and available `cores`."""
    base_tasks = min(settings.tasks, row_count // _MIN_ROWS_PER_TASK)
    return max(
        2,
        base_tasks,
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def _prepare_training_inputs(
    rows: DataFrame, settings: Settings, features: Sequence[str]
) -> tuple[BlockGBTClassifier, DataFrame]:
    require_columns(rows, [*features, LABEL])
    rows = with_class_weights(filter_labelled(rows), settings.fraud_weight)
    row_count = rows.count()
    if not row_count:
        raise ValueError("There are no labelled rows to train on")
    estimator = BlockGBTClassifier(
        tasks=choose_training_task_count(
            row_count, settings, rows.sparkSession.sparkContext.defaultParallelism
        ),
        labelCol=LABEL,
        weightCol="weight",
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample)),
        seed=settings.seed,
    )
    return estimator, rows.select(
        "transaction_id", feature_array(features).alias("features"), LABEL, "weight"
    )


def train_classifier(
    rows: DataFrame, settings: Settings = Settings(), features: Sequence[str] = FEATURES
) -> Classifier:
    """Fit boosted trees on the labelled rows. The same rows and settings give the same model on any cluster.

    `rows` is scanned several times and should be materialized.
    """
    estimator, training_df = _prepare_training_inputs(rows, settings, features)
    return Classifier(estimator.fit(training_df), tuple(features))


def train_classifiers(
    training_specs: Sequence[tuple[DataFrame, Settings]],
    features: Sequence[str] = FEATURES,
) -> list[Classifier]:
    """Train one classifier per (rows, settings) pair using shared Spark jobs. Results match `train_classifier`."""
    training_inputs = [
        _prepare_training_inputs(rows, settings, features)
        for rows, settings in training_specs
    ]
    return (
        [
            Classifier(model, tuple(features))
            for model in fit_models_jointly(training_inputs)
        ]
        if training_specs
        else []
    )


def score_transactions(
    classifier: Classifier, rows: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the fraud `probability` and 0/1 `prediction` columns. The input must contain the model's features."""
    require_columns(rows, classifier.features)
    forest = classifier.forest

    @F.arrow_udf("double")
    def predict_log_odds(features: pa.Array) -> pa.Array:
        return pa.array(
            margins(forest, features.flatten().to_numpy().reshape(len(features), -1))
        )

    probability = 1 / (1 + F.exp(-predict_log_odds(feature_array(classifier.features))))
    scored_df = rows.select("*", probability.alias("probability"))
    return scored_df.withColumn(
        "prediction", is_flagged("probability", threshold).cast("int")
    )


def top_features(classifier: Classifier, k: int = 10) -> list[tuple[str, float]]:
    """Return the top `k` features by gain-based importance, breaking ties by feature order."""
    importances = classifier.model.featureImportances.toArray()
    top_indices = (-importances).argsort(kind="stable")[:k]
    return [
        (classifier.features[index], round(float(importances[index]), METRIC_DIGITS))
        for index in top_indices
    ]
