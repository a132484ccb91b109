"""Tests that splits, folds and label shuffles have exact sizes and are deterministic for a given input and seed."""

import math
from collections import Counter

import pytest

from tests.support import collect_by_key, collect_records
from txnrisk.learning import sampling
from txnrisk.queries import training


def create_labelled_df(spark, num_rows=6_000):
    label_expr = "CASE WHEN id % 100 = 99 THEN NULL WHEN id % 13 = 0 THEN 1 ELSE 0 END AS is_fraud"
    return spark.range(num_rows).selectExpr(
        "id", "format_string('pay_%06d', id) AS transaction_id", label_expr
    )


@pytest.mark.parametrize(
    "sizes, share, quotas",
    [
        ({}, 0.2, {0: 0, 1: 0}),
        ({0: 1}, 0.2, {0: 1, 1: 0}),
        ({0: 1, 1: 1}, 0.2, {0: 0, 1: 1}),
        ({0: 98, 1: 3}, 0.2, {0: 20, 1: 1}),
        ({0: 100}, 0.07, {0: 7, 1: 0}),
        ({0: 49 * 10**15, 1: 10**15}, 0.2, {0: 98 * 10**14, 1: 2 * 10**14}),
    ],
)
def test_holdout_quotas_are_exact(sizes, share, quotas):
    assert sampling.compute_holdout_quotas(sizes, share) == quotas


def test_split_is_exact_deterministic_and_independent_of_id_order(spark, strained):
    split_rows = collect_by_key(sampling.stratified_split(create_labelled_df(spark)))
    class_counts = Counter(row["is_fraud"] for row in split_rows.values())
    holdout_rows = [row for row in split_rows.values() if row["split"] == "test"]
    assert len(split_rows) == 5_940
    assert Counter(
        row["is_fraud"] for row in holdout_rows
    ) == sampling.compute_holdout_quotas(class_counts, 0.2)
    counts_by_id_range = Counter(row["id"] // 1_000 for row in holdout_rows)
    assert all(
        abs(count / 990 - 0.2) < 2 / math.sqrt(990)
        for count in counts_by_id_range.values()
    )
    assert (
        collect_by_key(
            sampling.stratified_split(create_labelled_df(strained).repartition(7))
        )
        == split_rows
    )
    assert (
        collect_by_key(sampling.stratified_split(create_labelled_df(spark), seed=1))
        != split_rows
    )


def test_split_summary_matches_split_of_historical_data(spark, odd_dir):
    split_df = training.stratified_split(spark, odd_dir)
    rows = collect_by_key(split_df).values()
    train_labels = [row["is_fraud"] for row in rows if row["split"] == "train"]
    assert collect_records(sampling.summarize_split(split_df)) == [
        {
            "train_rows": len(train_labels),
            "test_rows": math.ceil(len(rows) / 5),
            "n_features": 25,
            "fraud_rate_train": round(sum(train_labels) / len(train_labels), 4),
            "test_size": 0.2,
        }
    ]


def test_stratified_folds_distribute_each_class_evenly(spark):
    fold_rows = collect_records(
        sampling.assign_stratified_folds(create_labelled_df(spark, 500), 3)
    )
    class_fold_counts = Counter((row["is_fraud"], row["fold"]) for row in fold_rows)
    for label in (0, 1):
        fold_sizes = [class_fold_counts[label, fold] for fold in range(3)]
        assert 0 < max(fold_sizes) <= min(fold_sizes) + 1


def test_shuffle_labels_preserves_fraud_count_and_reassigns_labels(spark):
    original = collect_by_key(create_labelled_df(spark))
    shuffled = collect_by_key(sampling.shuffle_labels(create_labelled_df(spark)))
    fraud_ids_before, fraud_ids_after = (
        {txn_id for txn_id, row in rows.items() if row["is_fraud"]}
        for rows in (original, shuffled)
    )
    assert len(fraud_ids_after) == len(fraud_ids_before)
    assert len(fraud_ids_after & fraud_ids_before) < 0.15 * len(fraud_ids_before)
