"""Gradient boosting over blocks of binned rows, validated against MLlib's GBTClassifier."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from tests.support import collect_by_key, values
from txnrisk.learning import boosting, classifier, histograms, validation
from txnrisk.learning.classifier import Classifier, Settings
from txnrisk.learning.local_blocks import LocalBlockCache
from txnrisk.operators.feature_checks import feature_array
from txnrisk.schema import FEATURES

FEATURE_NAMES = ("a", "b", "c")
FAST_SETTINGS = Settings(n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 23) AS {name}" for name in FEATURE_NAMES
    )
    features_df = spark.range(0, 3_000, 1, 2).selectExpr(
        "string(id) AS transaction_id", *feature_exprs
    )
    return features_df.selectExpr(
        "*", "int(pmod(hash(transaction_id), 100) < 15 + a + b * c / 12) AS is_fraud"
    )


def predict_probabilities(model, df):
    return values(
        collect_by_key(classifier.score_transactions(model, df)), "probability"
    )


def test_model_matches_mllib_without_sampling(spark, rows):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    trained = classifier.train_classifier(
        rows,
        replace(FAST_SETTINGS, n_trees=12, subsample=1, colsample=1),
        FEATURE_NAMES,
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    estimator = GBTClassifier(
        labelCol="is_fraud",
        weightCol="weight",
        maxIter=12,
        maxDepth=3,
        minInstancesPerNode=30,
    )
    mllib_model = estimator.fit(
        classifier.with_class_weights(rows).withColumn(
            "features", array_to_vector(feature_array(FEATURE_NAMES))
        )
    )
    assert predict_probabilities(trained, rows) == pytest.approx(
        predict_probabilities(Classifier(mllib_model, FEATURE_NAMES), rows), abs=1e-5
    )
    assert trained.model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-5
    )


def test_model_is_independent_of_task_count(rows, monkeypatch):
    expected = predict_probabilities(
        classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES), rows
    )
    monkeypatch.setattr(classifier, "_MIN_ROWS_PER_TASK", 700)
    monkeypatch.setattr(boosting, "_MOST_SUMS_AT_DRIVER", 2)
    assert (
        predict_probabilities(
            classifier.train_classifier(
                rows.repartition(3), FAST_SETTINGS, FEATURE_NAMES
            ),
            rows,
        )
        == expected
    )


def test_large_training_set_uses_all_cores():
    assert classifier.choose_training_task_count(16_000_000, Settings(), cores=12) == 12


def test_joint_training_matches_separate_training_and_shares_jobs(rows, monkeypatch):
    cases = [
        (rows, FAST_SETTINGS),
        (
            rows.filter("a < 15"),
            replace(FAST_SETTINGS, n_trees=2, max_depth=2, fraud_weight=1),
        ),
    ]
    expected = [
        predict_probabilities(classifier.train_classifier(*case, FEATURE_NAMES), rows)
        for case in cases
    ]
    jobs = []
    original_level_sums = boosting._level_sums
    monkeypatch.setattr(
        boosting,
        "_level_sums",
        lambda *args: jobs.append(1) or original_level_sums(*args),
    )
    assert [
        predict_probabilities(model, rows)
        for model in classifier.train_classifiers(cases, FEATURE_NAMES)
    ] == expected
    assert len(jobs) == FAST_SETTINGS.n_trees * FAST_SETTINGS.max_depth


def test_backtest_shares_jobs_across_months(rows, monkeypatch):
    feature_exprs = (
        f"{FEATURE_NAMES[index % 3]} AS {name}" for index, name in enumerate(FEATURES)
    )
    timestamped_df = rows.selectExpr(
        "*",
        "timestamp_seconds(int(transaction_id) * 2500) AS timestamp",
        *feature_exprs,
    )
    jobs = []
    original_level_sums = boosting._level_sums
    monkeypatch.setattr(
        boosting,
        "_level_sums",
        lambda *args: jobs.append(1) or original_level_sums(*args),
    )
    assert (
        validation.monthly_retrain_backtest(timestamped_df, FAST_SETTINGS).count() == 2
    )
    assert len(jobs) == FAST_SETTINGS.n_trees * FAST_SETTINGS.max_depth


def test_only_updated_margins_are_cached_after_each_tree(rows, monkeypatch):
    persisted_types = []
    original_persist = RDD.persist

    def record_types_and_persist(rdd, storage_level):
        persisted_types.append(set(rdd.map(lambda item: type(item).__name__).collect()))
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", record_types_and_persist)
    classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES)
    assert persisted_types == [{"Block"}, {"NoneType"}, {"ndarray"}, {"ndarray"}]


@pytest.mark.parametrize(
    "sizes", [[32, 2, 1, 7, 32, 23, 2, 32], [1, 1], [256, 200, 3], [20, 17]]
)
def test_feature_bundling_preserves_splits_and_histograms(sizes):
    bundles = histograms.Bundles.of([np.arange(size - 1) for size in sizes])
    bins = np.random.default_rng(0).integers(sizes, size=(500, len(sizes))).T
    codes = bundles.encode(bins)
    node_ids = np.arange(500) % 3
    code_counts = [
        np.bincount((node_ids << bits) + bundle_codes, minlength=3 << bits)
        for bits, bundle_codes in zip(bundles.bits, codes)
    ]
    bin_counts = bundles.by_feature(code_counts, max(sizes))
    for feature, feature_bins in enumerate(bins):
        assert (
            bundles.up_to(codes, feature, sizes[feature] // 3)
            == (feature_bins <= sizes[feature] // 3)
        ).all()
        assert (
            bin_counts[:, feature]
            == [
                np.bincount(feature_bins[node_ids == node], minlength=max(sizes))
                for node in range(3)
            ]
        ).all()


def test_blocks_are_sent_to_python_once_per_finished_tree_not_once_per_level(
    spark, rows, monkeypatch
):
    rows_sent = spark.sparkContext.accumulator(0)
    original_zip = RDD.zip

    def zip_and_count_rows(blocks, margins):
        return original_zip(blocks, margins).map(
            lambda pair: rows_sent.add(len(pair[0].sign)) or pair
        )

    monkeypatch.setattr(boosting, "_MOST_BLOCKS_SENT", 0)
    monkeypatch.setattr(RDD, "zip", zip_and_count_rows)
    classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES)
    assert rows_sent.value == (FAST_SETTINGS.n_trees - 1) * rows.count()


@pytest.mark.parametrize("sums_at_driver", [1, 64])
def test_local_block_cache_miss_does_not_change_model(
    rows, monkeypatch, sums_at_driver
):
    expected = predict_probabilities(
        classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES), rows
    )
    original_read = LocalBlockCache.read
    monkeypatch.setattr(boosting, "_MOST_BLOCKS_SENT", 0)
    monkeypatch.setattr(
        LocalBlockCache,
        "read",
        lambda cache, partition: original_read(cache, partition) if partition else None,
    )
    monkeypatch.setattr(boosting, "_MOST_SUMS_AT_DRIVER", sums_at_driver)
    assert (
        predict_probabilities(
            classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES), rows
        )
        == expected
    )


def test_training_cleans_up_local_block_cache(spark, rows):
    def list_cache_entries(_):
        local_dirs = os.environ["SPARK_LOCAL_DIRS"].split(",")
        return [
            name
            for local_dir in local_dirs
            for name in os.listdir(local_dir)
            if name.startswith("txnrisk-blocks-")
        ]

    cache_entries_rdd = spark.sparkContext.parallelize([0], 1).flatMap(
        list_cache_entries
    )
    entries_before = set(cache_entries_rdd.collect())
    classifier.train_classifier(rows, FAST_SETTINGS, FEATURE_NAMES)
    assert set(cache_entries_rdd.collect()) == entries_before


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 9])
def test_level_histograms_aggregate_sampled_rows_per_node(depth):
    rng = np.random.default_rng(depth)
    num_rows = 4_000
    bins = rng.integers(4, size=(9, num_rows))
    bundles = histograms.Bundles.of([np.arange(3)] * 9)
    sign, weight = np.where(np.arange(num_rows) < 300, [[1], [10]], [[-1], [1]])
    sampling_keys = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    margins = rng.normal(size=num_rows).astype(np.float32)
    block = histograms.Block(
        0,
        bundles,
        bundles.encode(bins),
        np.int8(sign),
        np.float32(weight[:300]),
        sampling_keys,
    )
    tree = histograms.BinnedTree(
        1.0, {node: (node.bit_length() - 1, 1) for node in range(1, 2**depth)}
    )
    nodes = list(range(2**depth, 2 ** (depth + 1), 2))
    node_by_row = np.ones(num_rows, int)
    for feature_bins in bins[:depth]:
        node_by_row = 2 * node_by_row + (feature_bins > 1)
    row_stats = [
        np.ones(num_rows),
        weight,
        2 * weight * (sign - np.tanh(margins, dtype=float)),
    ]
    for node, actual in zip(
        nodes,
        histograms.TreeLevel(tree, nodes, 4, 0.5, 1).histograms([(block, margins)]),
        strict=True,
    ):
        mask = (node_by_row == node) & (sampling_keys < 2**31)
        expected = [
            [np.bincount(feature_bins[mask], stat[mask], 4) for stat in row_stats]
            for feature_bins in bins
        ]
        np.testing.assert_allclose(
            actual, np.swapaxes(expected, 1, 2), rtol=0, atol=1e-3
        )


@pytest.mark.parametrize("sizes", [[32, 2, 1, 7, 32, 23, 2, 32], [1, 1], [256, 200, 3]])
def test_bit_planes_preserve_codes_and_splits(sizes):
    bundles = histograms.Bundles.of([np.arange(size - 1) for size in sizes])
    bins = np.random.default_rng(0).integers(sizes, size=(501, len(sizes))).T
    bit_planes = bundles.planes(codes := bundles.encode(bins))
    assert (bundles.codes(bit_planes, 501) == codes).all()
    for feature, feature_bins in enumerate(bins):
        for split_bin in range(sizes[feature] - 1):
            assert (
                bundles.above(bit_planes, feature, split_bin)
                == np.packbits(feature_bins > split_bin)
            ).all()


@pytest.mark.parametrize(
    ("splits", "nodes"), [({}, [1]), ({1: (0, 1), 2: (1, 2)}, [3, 4])]
)
def test_histograms_are_independent_of_rows_per_pass(monkeypatch, splits, nodes):
    rng, num_rows = np.random.default_rng(0), 1_003
    bundles = histograms.Bundles.of([np.arange(3)] * 2)
    codes = bundles.encode(rng.integers(4, size=(2, num_rows)))
    sampling_keys = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    sign = rng.choice(np.int8([-1, 1]), num_rows)
    margins = np.float32(rng.normal(size=num_rows))
    blocks_with_margins = [
        (
            histograms.Block(
                0,
                bundles,
                codes,
                sign,
                np.float32(rng.integers(2, 9, size=300)),
                sampling_keys,
            ),
            margins,
        )
    ]
    level = histograms.TreeLevel(histograms.BinnedTree(1.0, splits), nodes, 4, 0.8, 1)
    expected = level.histograms(blocks_with_margins)
    monkeypatch.setattr(histograms, "_ROWS_PER_PASS", 70)
    assert (level.histograms(blocks_with_margins) == expected).all()
