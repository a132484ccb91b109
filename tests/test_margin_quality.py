"""Tests for exact ranking of multiple margins per row, using score ranges of bounded size."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_random_tree
from tests.support import (
    create_df,
    collect_by_key,
    compute_pairwise_auc,
    collect_records,
)
from txnrisk import schema
from txnrisk.learning import inspection, margin_quality
from txnrisk.learning.forest import StoredModels


@pytest.fixture(scope="module")
def gold_and_models(spark):
    feature_exprs = (
        f"pmod(hash(id, '{name}'), 20) AS {name}" for name in schema.FEATURES
    )
    gold_df = spark.range(0, 50, 1, 1).selectExpr(
        "string(id) AS transaction_id", "int(id % 2) AS is_fraud", *feature_exprs
    )
    tree = generate_random_tree(random.Random(1), 20) | {
        "model_id": 1,
        "boost_round": 1,
    }
    return gold_df, StoredModels(create_df(spark, [tree], schema.MODEL_TREES))


@pytest.mark.parametrize("label", ["int(id % 7 < 2)", "0"])
def test_range_partitioned_metrics_match_pairwise_auc_and_log_loss(
    spark, monkeypatch, label
):
    monkeypatch.setattr(margin_quality, "_SCORES_PER_RANGE", 250)
    margins_expr = "array(sin(id) - id % 7 / 9, double(id % 3), 0D, signum(sin(id)) * 1e-12) AS outputs"
    margins_df = spark.range(0, 900, 1, 2).selectExpr(
        "id % 2 AS model_id", f"{label} AS is_fraud", margins_expr
    )
    metrics_df = margin_quality.compute_margin_metrics(margins_df, lambda df, _: df)
    actual = collect_by_key(
        metrics_df.withColumn("case", F.expr("4 * model_id + position")), "case"
    )
    input_rows = collect_records(margins_df)
    assert sorted(actual) == list(range(8))
    for result in actual.values():
        model_rows = [
            row for row in input_rows if row["model_id"] == result["model_id"]
        ]
        scores, labels = np.array(
            [
                (row["outputs"][result["position"]], row["is_fraud"])
                for row in model_rows
            ]
        ).T
        assert result["scored_rows"] == len(model_rows)
        assert result["roc_auc"] == pytest.approx(
            compute_pairwise_auc(scores.round(9), labels), abs=1e-12
        )
        assert result["log_loss"] == pytest.approx(
            np.log1p(np.exp(scores * (1 - 2 * labels))).mean(), abs=1e-12
        )


def test_permutation_importance_does_not_explode_margins(gold_and_models, capsys):
    inspection.compute_permutation_importance(*gold_and_models).explain()
    assert "explode(outputs" not in capsys.readouterr().out


def test_evaluate_by_tree_count_does_not_explode_margins(gold_and_models, capsys):
    inspection.evaluate_by_tree_count(*gold_and_models).explain()
    assert "explode(outputs" not in capsys.readouterr().out
