"""Monotonic calibration of classifier margins to probabilities, fitted on a bounded held-out sample."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.examples import checkpoint_for_training


@dataclass(frozen=True)
class Sigmoid:
    """Calibrator that applies the logistic function to `margin * slope + intercept`."""

    slope: float
    intercept: float

    @classmethod
    def constant(cls, label: bool) -> "Sigmoid":
        """Return a calibrator that always outputs 1 if `label` is true and 0 otherwise."""
        return cls(0.0, math.inf if label else -math.inf)

    def __call__(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-(margin * self.slope + self.intercept)))


def fit_sigmoid(examples: DataFrame) -> Sigmoid:
    """Fit Platt scaling of `margin` to a 0/1 `label`. Label smoothing keeps the slope finite on separable data."""
    with checkpoint_for_training(examples.select("margin", "label")) as examples:
        n_pos, n_neg = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        if not n_pos or not n_neg:
            return Sigmoid(0.0, math.log((n_pos + 1) / (n_neg + 1)))
        smoothed = examples.withColumn(
            "target",
            F.expr(f"if(label = 1, {n_pos + 1}D / {n_pos + 2}, 1D / {n_neg + 2})"),
        )
        weighted = smoothed.selectExpr(
            "margin", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
        )
        weighted = weighted.withColumn("features", array_to_vector(F.array("margin")))
        model = LogisticRegression(weightCol="weight", maxIter=50).fit(weighted)
    # Round for reproducibility: partial sums are merged in arbitrary order, so the last digits vary between runs.
    return Sigmoid(
        *(float(f"{value:.6g}") for value in (model.coefficients[0], model.intercept))
    )


def fit_isotonic(examples: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of a 0/1 `label` on a `margin` between 0 and 1.

    A synthetic example at each endpoint anchors the curve where a small sample has no coverage.
    """
    endpoints = examples.sparkSession.sql(
        "SELECT * FROM VALUES (0D, 0), (1D, 1) AS ends(margin, label)"
    )
    with checkpoint_for_training(
        examples.select("margin", "label").union(endpoints)
    ) as training_data:
        return IsotonicRegression(featuresCol="margin").fit(training_data)
