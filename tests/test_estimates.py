"""Tests comparing calibration, sketches and connected components with exact brute-force results."""

import random
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    run_reference_sql,
    collect_by_key,
    compute_pairwise_auc,
    collect_records,
    values,
)
from txnrisk.learning import calibration, gate, metrics
from txnrisk.operators import network, sketches
from txnrisk.queries import evaluation, features, investigation
from txnrisk.sources.inputs import read_input


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_isotonic(steps):
    """Assert that calibrated values match the max-min formula for isotonic regression.

    The fit at index i is the max over start <= i of the min over end > i of the fraud rate in steps[start:end].
    """
    steps = sorted(steps, key=lambda step: step["score"])
    cum_rows, cum_frauds = (
        [0, *accumulate(step[name] for step in steps)]
        for name in ("row_count", "fraud_count")
    )
    for i, step in enumerate(steps):
        ends = range(i + 1, len(steps) + 1)
        expected = max(
            min(
                (cum_frauds[end] - cum_frauds[start])
                / (cum_rows[end] - cum_rows[start])
                for end in ends
            )
            for start in range(i + 1)
        )
        assert step["calibrated"] == pytest.approx(expected)


def test_calibration_matches_isotonic_regression(strained, odd_dir):
    steps_by_run = group_rows(
        collect_records(evaluation.calibrate_scores(strained, odd_dir)), "run_id"
    )
    predictions = group_rows(
        run_reference_sql(odd_dir, "usable_scores").to_pylist(), "run_id", "score"
    )
    row_counts = {
        (step["run_id"], step["score"]): step["row_count"]
        for steps in steps_by_run.values()
        for step in steps
    }
    assert row_counts == {key: len(rows) for key, rows in predictions.items()}
    for steps in steps_by_run.values():
        assert_isotonic(steps)


def test_calibration_pools_across_multiple_block_levels(strained, odd_dir):
    scores_df = metrics.usable_scores(
        read_input(strained, odd_dir, "holdout_scores")
    ).filter("run_id = 'spread'")
    for score_expr in ("score", "1 - score"):
        assert_isotonic(
            collect_records(
                calibration.calibrate_scores(
                    scores_df.withColumn("score", F.expr(score_expr)), fan_in=2
                )
            )
        )


def test_calibration_pools_fully_when_blocks_far_exceed_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "300")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1")
    decreasing_df = session.range(600, numPartitions=1).selectExpr(
        "id / 600 AS score", "int(id < 150) AS is_fraud"
    )
    assert [
        row["calibrated"]
        for row in collect_records(calibration.calibrate_scores(decreasing_df))
    ] == [0.25] * 600


def test_auc_bounds_hold_for_tied_clustered_and_single_class_runs(strained, odd_dir):
    estimates = collect_by_key(evaluation.approx_roc_auc(strained, odd_dir), "run_id")
    runs = group_rows(run_reference_sql(odd_dir, "usable_scores").to_pylist(), "run_id")
    assert len(estimates) == len(runs)
    for (run_id,), rows in runs.items():
        labels = [row["is_fraud"] for row in rows]
        estimate = estimates[run_id]
        exact = compute_pairwise_auc([row["score"] for row in rows], labels)
        assert (estimate["fraud_rows"], estimate["legit_rows"]) == (
            labels.count(1),
            labels.count(0),
        )
        if exact is None:
            assert (
                estimate["approx_auc"]
                is estimate["auc_low"]
                is estimate["auc_high"]
                is None
            )
            assert estimate["gate"] == "fail"
        else:
            assert (
                estimate["auc_low"]
                <= exact
                <= estimate["auc_high"]
                <= estimate["auc_low"] + 0.004
            )
            assert estimate["approx_auc"] == pytest.approx(exact, abs=0.002)


def test_calibration_pools_fully_when_blocks_far_exceed_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "300")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1")
    decreasing_df = session.range(600, numPartitions=1).selectExpr(
        "id / 600 AS score", "int(id < 150) AS is_fraud"
    )
    assert [
        row["calibrated"]
        for row in collect_records(calibration.calibrate_scores(decreasing_df))
    ] == [0.25] * 600


def test_auc_bounds_hold_after_sketch_compression(spark):
    labels_df = spark.range(300_000, numPartitions=6).selectExpr(
        "int(id % 9 = 0) AS is_fraud"
    )
    scored_df = labels_df.withColumn(
        "score", F.expr("pow(rand(1), 30 - 27 * is_fraud)")
    )
    estimate = metrics.approx_roc_auc(scored_df).first()
    exact = metrics.roc_auc(scored_df).first().roc_auc
    assert estimate.auc_low <= exact <= estimate.auc_high


def test_gate_forecast_accounts_for_rounding(spark):
    bounds_df = spark.sql(
        "VALUES (0.89995D, 0.91D), (0.8999D, 0.89995D), (0.89D, 0.89994D) AS bounds(auc_low, auc_high)"
    )
    assert [
        row["gate"] for row in collect_records(gate.with_gate_forecast(bounds_df))
    ] == ["pass", "unsure", "fail"]


def assert_within_tolerance(estimate: int, distinct_values: set):
    exact = len(distinct_values - {None})
    assert abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_counterparties(spark, odd_dir):
    silver_rows = run_reference_sql(odd_dir, "silver_clean").to_pylist()
    estimates = group_rows(
        collect_records(investigation.approx_distinct_counterparties(spark, odd_dir)),
        "entity_type",
        "entity_id",
    )
    for entity_type, counterparty_col in (
        ("user", "merchant_id"),
        ("merchant", "user_id"),
    ):
        for (entity_id,), rows in group_rows(silver_rows, f"{entity_type}_id").items():
            if entity_id is not None:
                [estimate] = estimates.pop((entity_type, entity_id))
                assert estimate["txn_count"] == len(rows)
                assert_within_tolerance(
                    estimate["approx_distinct"], {row[counterparty_col] for row in rows}
                )
    assert not estimates


def test_distinct_estimates_handle_high_cardinality_nulls_and_empty_strings(spark):
    users_df = spark.range(60_000).selectExpr("string(id % 40000) AS user_id")
    payments_df = users_df.withColumn(
        "merchant_id", F.expr("if(user_id = '0', NULL, '')")
    )
    estimates = collect_by_key(
        sketches.approx_distinct_counterparties(payments_df).filter(
            "entity_id IN ('', '0', '1')"
        ),
        "entity_id",
    )
    assert estimates[""]["approx_distinct"] == pytest.approx(39_999, rel=0.05)
    assert (estimates["0"]["approx_distinct"], estimates["1"]["approx_distinct"]) == (
        0,
        1,
    )


def test_weekly_merchant_users(strained, odd_dir):
    silver_rows = [
        row | {"day": row["timestamp"].date()}
        for row in run_reference_sql(odd_dir, "silver_clean").to_pylist()
    ]
    estimates = collect_records(
        investigation.approx_weekly_merchant_users(strained, odd_dir)
    )
    assert len(estimates) == sum(
        merchant is not None
        for merchant, _ in group_rows(silver_rows, "merchant_id", "day")
    )
    by_merchant = group_rows(silver_rows, "merchant_id")
    for estimate in estimates:
        payments = by_merchant[(estimate["merchant_id"],)]
        window_rows = [
            row for row in payments if 0 <= (estimate["txn_date"] - row["day"]).days < 7
        ]
        assert estimate["txn_count_7d"] == len(window_rows)
        assert_within_tolerance(
            estimate["approx_users_7d"], {row["user_id"] for row in window_rows}
        )


def test_feature_quantiles_are_within_rank_error(spark, larger_sample_dir):
    rows_by_label = group_rows(
        run_reference_sql(larger_sample_dir, "training_matrix").to_pylist(), "is_fraud"
    )
    estimates = collect_records(
        features.approx_feature_quantiles(spark, larger_sample_dir)
    )
    assert len(estimates) == 2 * 25 * 7
    for estimate in estimates:
        observed = [
            row[estimate["feature"]] for row in rows_by_label[estimate["is_fraud"],]
        ]
        tolerance = 1e-9 + 1e-6 * abs(estimate["approx_value"])
        min_rank = 1 + sum(
            value < estimate["approx_value"] - tolerance for value in observed
        )
        max_rank = sum(
            value <= estimate["approx_value"] + tolerance for value in observed
        )
        rank_error = 0.001 * len(observed) + 1
        assert estimate["row_count"] == len(observed)
        assert (
            min_rank <= max_rank
            and min_rank - rank_error
            <= len(observed) * estimate["pct"] / 100
            <= max_rank + rank_error
        )


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(300, 500)),
        *((799, n) for n in range(600, 799)),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(170)
    ]
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["node", "other"])
    )
    actual = collect_by_key(network.connected_components(edges_df), "node")
    assert values(actual, "component") == {
        node: min(component) for node, component in component_by_node.items()
    }
