"""Tests that batch scoring with stored trees matches a row-by-row reference traversal."""

import random

import numpy as np
import pytest

from tests.odd_tables import generate_random_tree
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_by_key,
    compute_pairwise_auc,
    collect_records,
    compute_reference_log_odds,
)
from txnrisk import schema
from txnrisk.learning import inspection, scoring
from txnrisk.learning.forest import StoredModels, Tree
from txnrisk.queries import serving
from txnrisk.schema import FEATURES
from txnrisk.sources.inputs import read_input


def test_models_too_large_to_broadcast_match_reference_responses(spark, odd_dir):
    models = StoredModels(
        read_input(spark, odd_dir, "model_trees"), max_broadcast_nodes=10
    )
    requests_df = (
        read_input(spark, odd_dir, "endpoint_requests").drop("received_at").distinct()
    )
    assert not models.fits_broadcast
    responses = collect_records(scoring.score_requests(requests_df, models))
    assert_same_rows(
        responses, run_reference_sql(odd_dir, "score_endpoint_requests").to_pylist()
    )


def test_empty_model_table_is_rejected(spark):
    with pytest.raises(ValueError, match="no stored model"):
        StoredModels(create_df(spark, [], schema.MODEL_TREES), newest_only=True)


def test_margins_with_swaps_match_reference_traversal():
    rng = random.Random(5)
    trees = [generate_random_tree(rng, num_splits) for num_splits in (0, 1, 40, 150)]
    original_rows, donor_rows = (
        np.random.default_rng(5).lognormal(1, 2, (2, 40, len(FEATURES))).round()
    )
    actual = inspection.margins_with_swaps(
        [Tree(tree) for tree in trees], np.hstack([original_rows, donor_rows])
    )
    swap_masks = np.vstack([np.eye(len(FEATURES)), np.zeros(len(FEATURES))])
    expected = [
        [
            compute_reference_log_odds(trees, np.where(mask, donor, original))
            for mask in swap_masks
        ]
        for original, donor in zip(original_rows, donor_rows)
    ]
    assert actual == pytest.approx(np.array(expected))


def test_permutation_importance_is_nonzero_only_for_used_feature(spark, strained):
    stump = {
        "model_id": 1,
        "boost_round": 1,
        "split_feature": [2, 0, 0],
        "split_value": [0.5, 0, 0],
    }
    stump |= {
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
        "node_value": [0, -1.0, 1.0],
    }

    def compute_importances(session, num_partitions):
        column_exprs = (
            f"int(id % 4 = 0) AS {name}" for name in (*FEATURES, schema.LABEL)
        )
        gold_df = session.range(9_000, numPartitions=num_partitions).selectExpr(
            "string(id) AS transaction_id", *column_exprs
        )
        models = StoredModels(create_df(session, [stump], schema.MODEL_TREES))
        return collect_by_key(
            inspection.compute_permutation_importance(gold_df, models), "feature"
        )

    importances = compute_importances(spark, 1)
    assert compute_importances(strained, 5) == importances
    used_feature = importances.pop(FEATURES[2])
    assert (
        used_feature["baseline_auc"],
        used_feature["importance_rank"],
        used_feature["scored_rows"],
    ) == (1, 1, 9_000)
    assert used_feature["shuffled_auc"] == pytest.approx(0.5, abs=0.03)
    assert {row["auc_drop"] for row in importances.values()} == {0}


def test_permutation_baseline_matches_latest_model_auc(spark, sample_dir):
    labels = {
        row["transaction_id"]: row["is_fraud"]
        for row in run_reference_sql(sample_dir, "training_matrix").to_pylist()
    }
    scored_rows = run_reference_sql(sample_dir, "batch_score_transactions").to_pylist()
    scores = {row["transaction_id"]: row["probability"] for row in scored_rows}
    expected_auc = compute_pairwise_auc(
        [scores[txn_id] for txn_id in labels], list(labels.values())
    )
    importances = collect_by_key(
        serving.permutation_importance(spark, sample_dir), "importance_rank"
    )
    assert sorted(row["feature"] for row in importances.values()) == sorted(FEATURES)
    assert importances[1]["baseline_auc"] == pytest.approx(expected_auc)
    assert importances[1]["auc_drop"] > max(0, importances[25]["auc_drop"])
