"""Tests for classifier training, persistence and validation, using fewer trees than the 200 in production."""

import inspect
import json
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    collect_by_key,
    compute_pairwise_auc,
    collect_records,
    values,
)
from txnrisk import schema
from txnrisk.learning import classifier, gate, scoring, validation
from txnrisk.learning.classifier import Settings
from txnrisk.learning.forest import StoredModels
from txnrisk.learning.registry import ModelRegistry
from txnrisk.operators.point_in_time import point_in_time_gold
from txnrisk.plans.training import Run, fit_on_split, train_and_evaluate
from txnrisk.queries import training
from txnrisk.queries._shared import materialize_gold, materialize_silver
from txnrisk.sources import run_store
from txnrisk.sources.export import export_parquet
from txnrisk.sources.scratch import materialize

FAST_SETTINGS = Settings(n_trees=8, learning_rate=0.3)
MINIMAL_SETTINGS = Settings(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def gold(spark, larger_sample_dir):
    return materialize_gold(spark, larger_sample_dir)


@pytest.fixture(scope="module")
def fit(gold):
    return fit_on_split(gold, FAST_SETTINGS)


@pytest.fixture(scope="module")
def leak_free(spark, larger_sample_dir):
    return materialize(
        point_in_time_gold(materialize_silver(spark, larger_sample_dir)), "features"
    )


def compute_auc(rows, score_column="probability"):
    return compute_pairwise_auc(
        [row[score_column] for row in rows], [row["is_fraud"] for row in rows]
    )


def test_model_meets_auc_threshold_on_test_set(fit):
    scored_rows = collect_records(
        classifier.score_transactions(fit.classifier, fit.side("test"))
    )
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in scored_rows
    )
    assert compute_auc(scored_rows) >= 0.90


def test_top_features_are_sorted_by_importance_and_top_three_exclude_calendar_features(
    fit,
):
    names, importances = zip(*classifier.top_features(fit.classifier))
    assert len(set(names)) == 10 and not {"is_weekend", "day_of_week"} & set(names[:3])
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 0.399 <= sum(importances) <= 1.001
    )


def test_training_is_independent_of_partitioning_and_cluster_size(fit, monkeypatch):
    monkeypatch.setattr(classifier, "_MIN_ROWS_PER_TASK", 100)
    assert (
        classifier.choose_training_task_count(
            fit.side("test").count(), MINIMAL_SETTINGS
        )
        == 8
    )

    def train_and_predict(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = classifier.train_classifier(
            fit.side("test").repartition(parallelism), MINIMAL_SETTINGS
        )
        return values(
            collect_by_key(classifier.score_transactions(model, fit.side("test"))),
            "probability",
        )

    assert train_and_predict(3) == pytest.approx(train_and_predict(5), abs=1e-12)


def test_production_params_and_class_weights_are_passed_to_estimator(fit, monkeypatch):
    def capture_fit_inputs(estimator, train_df):
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        return params, dict(
            train_df.select(estimator.getLabelCol(), estimator.getWeightCol())
            .distinct()
            .collect()
        )

    monkeypatch.setattr(GBTClassifier, "fit", capture_fit_inputs)
    params, class_weights = classifier.train_classifier(fit.side("test")).model
    expected = {
        "maxIter": 200,
        "maxDepth": 6,
        "stepSize": 0.1,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
    }
    assert (
        expected | {"minInstancesPerNode": 30, "seed": 42}
    ).items() <= params.items()
    assert class_weights == {0: 1.0, 1: 10.0}


@pytest.mark.parametrize("module", [training, validation])
def test_validation_defaults_to_production_settings(module):
    for name in (
        "hyperparameter_search",
        "out_of_time_validation",
        "monthly_retrain_backtest",
        "shuffled_label_check",
    ):
        assert (
            inspect.signature(getattr(module, name)).parameters["settings"].default
            == Settings()
        )


def test_input_with_missing_feature_or_label_is_rejected(fit, gold):
    with pytest.raises(ValueError, match="amount_zscore"):
        classifier.score_transactions(fit.classifier, gold.drop("amount_zscore"))
    with pytest.raises(ValueError, match="is_fraud"):
        classifier.training_matrix(gold.drop("is_fraud"))
    with pytest.raises(ValueError, match="no labelled rows"):
        classifier.train_classifier(gold.filter("is_fraud IS NULL"))


def test_registered_model_scores_match_after_reload_and_as_tree_table(
    spark, fit, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path), "north/1", "risk")
    test_df = fit.side("test")
    Path(registry.folder(1)).mkdir(parents=True)
    assert (registry.register(fit.classifier, test_df), registry.versions()) == (2, [2])
    with pytest.raises(LookupError):
        registry.load(1)

    def collect_probabilities(scored_df):
        return {
            txn_id: row["probability"]
            for txn_id, row in collect_by_key(scored_df).items()
        }

    expected = pytest.approx(
        collect_probabilities(classifier.score_transactions(fit.classifier, test_df)),
        abs=1e-12,
    )
    assert (
        collect_probabilities(classifier.score_transactions(registry.load(2), test_df))
        == expected
    )
    stored_models = StoredModels(registry.trees(2))
    assert (
        collect_probabilities(
            scoring.score_with_latest_model(test_df, stored_models, "transaction_id")
        )
        == expected
    )
    signature = json.loads(Path(registry.folder(2), "signature.json").read_text())
    inputs = [(column["name"], column["type"]) for column in signature["inputs"]]
    assert inputs == [(name, "double") for name in schema.FEATURES]
    assert spark.read.parquet(f"{registry.folder(2)}/example").count() == 5


def test_training_job_logs_metadata_and_metrics_to_run_store(
    spark, gold, fit, tmp_path
):
    root = str(tmp_path / "store")
    run = Run("monday", "north", "risk", timestamp_at(0), {"env": "test"})
    export_parquet(gold, str(tmp_path / "export"))
    [report] = collect_records(
        train_and_evaluate(spark, str(tmp_path / "export"), root, run, FAST_SETTINGS)
    )
    scored_rows = collect_records(
        classifier.score_transactions(fit.classifier, fit.side("test"))
    )
    assert (
        report["test_rows"]
        == math.ceil(fit.split.count() / 5)
        == sum(report[name] for name in schema.CONFUSION)
    )
    assert report["true_positives"] == sum(
        row["is_fraud"] and row["prediction"] for row in scored_rows
    )
    assert report["roc_auc"] == round(compute_auc(scored_rows), 4)
    runs_df = run_store.run_records_table(spark, root).read()
    [record] = collect_records(runs_df)
    assert (record["n_estimators"], record["model_version"], record["tags"]) == (
        8,
        1,
        [("env", "test")],
    )
    assert [
        tuple(entry.values()) for entry in record["top_features"]
    ] == classifier.top_features(fit.classifier)
    history_df = gate.get_run_metrics_history(
        runs_df, run_store.read_metric_files(spark, root)
    )
    assert history_df.first().roc_auc == report["roc_auc"]


def test_all_transactions_are_scored_with_their_assigned_split(spark, odd_dir):
    scored_rows = collect_by_key(
        training.train_and_score(spark, odd_dir, MINIMAL_SETTINGS)
    )
    split_rows = collect_by_key(training.stratified_split(spark, odd_dir))
    unlabelled = {
        txn_id: "unlabelled"
        for txn_id, row in scored_rows.items()
        if row["is_fraud"] is None
    }
    assert unlabelled and len(scored_rows) == materialize_silver(spark, odd_dir).count()
    assert values(scored_rows, "split") == unlabelled | values(split_rows, "split")
    assert all(0 <= row["probability"] <= 1 for row in scored_rows.values())
    curve = collect_by_key(
        training.training_curve(spark, odd_dir, MINIMAL_SETTINGS), "n_trees"
    )
    train_rows = [row for row in scored_rows.values() if row["split"] == "train"]
    assert (sorted(curve), curve[2]["train_rows"]) == ([1, 2], len(train_rows))
    assert curve[2]["train_auc"] == pytest.approx(compute_auc(train_rows))


def test_reports_for_newly_trained_model_are_consistent(spark, odd_dir):
    [report] = collect_records(
        training.train_and_evaluate(spark, odd_dir, MINIMAL_SETTINGS)
    )
    reloaded_scores = collect_records(
        training.model_save_and_reload(spark, odd_dir, MINIMAL_SETTINGS)
    )
    assert all(
        row["probability_fitted"] == row["probability_reloaded"]
        for row in reloaded_scores
    )
    assert (
        len(reloaded_scores),
        round(compute_auc(reloaded_scores, "probability_fitted"), 4),
    ) == (report["test_rows"], report["roc_auc"])
    assert sorted(
        collect_by_key(
            training.top_features(spark, odd_dir, MINIMAL_SETTINGS), "importance_rank"
        )
    ) == list(range(1, 11))


def test_hyperparameter_search_validates_each_row_once_and_selects_best_mean_auc(
    spark, larger_sample_dir, fit
):
    train_df = fit.side("train")
    results = collect_records(
        training.hyperparameter_search(spark, larger_sample_dir, MINIMAL_SETTINGS)
    )
    assert len(results) == 4 and {row["validated_rows"] for row in results} == {
        train_df.count()
    }
    assert all(row["min_auc"] <= row["mean_auc"] <= row["max_auc"] for row in results)
    assert [row for row in results if row["is_best"]] == [
        max(results, key=lambda row: row["mean_auc"])
    ]


def test_out_of_time_validation_scores_latest_20_percent(
    spark, larger_sample_dir, leak_free
):
    timestamps = sorted(
        row["timestamp"]
        for row in collect_records(
            leak_free.filter("is_fraud IS NOT NULL").select("timestamp")
        )
    )
    cutoff = timestamps[math.ceil(4 * len(timestamps) / 5) - 1]
    scored_rows = collect_records(
        training.out_of_time_validation(spark, larger_sample_dir, FAST_SETTINGS)
    )
    assert sorted(row["timestamp"] for row in scored_rows) == [
        ts for ts in timestamps if ts > cutoff
    ]
    assert compute_auc(scored_rows) >= 0.75


def test_backtest_trains_on_all_earlier_months(spark, larger_sample_dir, leak_free):
    monthly_counts = dict(
        leak_free.filter("is_fraud IS NOT NULL")
        .groupBy(F.month("timestamp"))
        .count()
        .collect()
    )
    settings = replace(FAST_SETTINGS, n_trees=4)
    monthly_results = collect_by_key(
        training.monthly_retrain_backtest(spark, larger_sample_dir, settings),
        "month_start",
    )
    assert {
        start: (row["train_rows"], row["test_rows"])
        for start, row in monthly_results.items()
    } == {
        date(2025, 10, 1): (monthly_counts[9], monthly_counts[10]),
        date(2025, 11, 1): (monthly_counts[9] + monthly_counts[10], monthly_counts[11]),
    }
    for row in monthly_results.values():
        assert row["roc_auc"] >= 0.70 and (row["decision"] == gate.DEPLOY) == (
            row["roc_auc"] >= 0.9
        )
    assert validation.monthly_retrain_backtest(
        leak_free.filter("month(timestamp) = 9")
    ).isEmpty()


def test_gate_rejects_model_trained_on_shuffled_labels(spark, larger_sample_dir):
    [result] = collect_records(
        training.shuffled_label_check(spark, larger_sample_dir, MINIMAL_SETTINGS)
    )
    assert (result["n_features"], result["decision"]) == (23, gate.REJECT)
    assert abs(result["roc_auc"] - 0.5) <= 1.5 / math.sqrt(result["test_frauds"])
