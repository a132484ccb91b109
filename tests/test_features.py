"""Tests for feature invariants and for feature values against hand-computed examples."""

import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_raw_row,
    create_df,
    collect_by_key,
    make_bronze_row,
    collect_records,
    create_silver_df,
)
from txnrisk import schema
from txnrisk.operators import arrivals, features, point_in_time, velocity
from txnrisk.operators.cleaning import build_silver
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import materialize

THREE_PAYMENTS = [
    make_bronze_row("a", 0, amount=10.0),
    make_bronze_row("b", 3_600, amount=20.0),
    make_bronze_row("c", 3_601, amount=30.0),
]


def column(rows: dict, name: str) -> list:
    return [rows[key][name] for key in sorted(rows)]


def test_gold_features_match_hand_computed_values(spark):
    gold_rows = collect_by_key(
        features.build_gold(create_silver_df(spark, THREE_PAYMENTS))
    )
    assert column(gold_rows, "txn_count_1h") == [1, 2, 2]
    assert column(gold_rows, "amount_sum_1h") == [10, 30, 50]
    assert column(gold_rows, "amount_vs_avg_ratio") == [0.5, 1, 1.5]
    assert column(gold_rows, "amount_zscore") == [-1, 0, 1]


def test_defaults_for_single_payment_without_merchant(spark):
    payment = make_bronze_row(
        "a",
        DAY / 2,
        merchant_id=None,
        merchant_category="Travel",
        is_foreign=None,
        is_fraud=None,
    )
    gold_df = features.build_gold(create_silver_df(spark, [payment]))
    assert gold_df.dtypes == create_df(spark, [], schema.GOLD).dtypes
    row = collect_by_key(gold_df)["a"]
    assert [
        row[name]
        for name in (
            *features.ZERO_WHEN_UNKNOWN,
            "amount_zscore",
            "merchant_category_enc",
        )
    ] == [0] * 7
    assert (
        row["amount_vs_avg_ratio"],
        row["merchant_txn_count"],
        row["merchant_avg_amount"],
    ) == (1, None, None)


@pytest.mark.parametrize(
    "compute", [velocity.velocity_in_one_window, velocity.velocity_in_periods]
)
def test_velocity_matches_brute_force_for_any_horizon(spark, compute):
    offsets = [n * n % 97 - 40 for n in range(60)]
    rows = [
        make_bronze_row(f"{n:02d}", offset, amount=n + 0.1)
        for n, offset in enumerate(offsets)
    ]
    actual = collect_by_key(
        compute(
            create_silver_df(spark, rows),
            velocity.Horizons(counts={"0s": 0, "13s": 13}, sums={"5s": 5}),
        )
    )

    def get_window_amounts(horizon: int) -> list[list[float]]:
        return [
            [
                n + 0.1
                for n, offset in enumerate(offsets)
                if 0 <= window_end - offset <= horizon
            ]
            for window_end in offsets
        ]

    assert column(actual, "txn_count_0s") == list(map(len, get_window_amounts(0)))
    assert column(actual, "txn_count_13s") == list(map(len, get_window_amounts(13)))
    assert column(actual, "amount_sum_5s") == [
        round(sum(amounts), 2) for amounts in get_window_amounts(5)
    ]


def test_velocity_counts_and_sums_can_be_added_separately(spark):
    silver_df = create_silver_df(spark, THREE_PAYMENTS)
    combined_df = velocity.velocity_sums(velocity.velocity_counts(silver_df))
    assert collect_by_key(combined_df) == collect_by_key(
        velocity.with_velocity(silver_df)
    )


def test_features_are_independent_of_partitioning_and_hot_key_handling(
    spark, strained, odd_dir
):
    def collect_gold(session, num_partitions):
        silver_df = build_silver(
            read_input(session, odd_dir, "transactions_raw")
        ).repartition(num_partitions)
        return collect_records(
            features.build_gold(materialize(silver_df, "silver"), as_of=timestamp_at(0))
        )

    assert_same_rows(collect_gold(strained, 7), collect_gold(spark, 1))


def test_point_in_time_features_ignore_own_label_and_future_rows(spark):
    def get_target_features(rows):
        return collect_by_key(
            point_in_time.point_in_time_gold(create_silver_df(spark, rows)).drop(
                schema.LABEL
            )
        )["c"]

    baseline = get_target_features(THREE_PAYMENTS)
    relabelled = [
        *THREE_PAYMENTS[:2],
        THREE_PAYMENTS[2] | {"is_fraud": 1},
        make_bronze_row("d", DAY, amount=900.0, is_fraud=1),
    ]
    assert get_target_features(relabelled) == baseline
    assert (
        baseline["user_txn_count"],
        baseline["merchant_avg_amount"],
        baseline["amount_vs_avg_ratio"],
    ) == (2, 15, 2)


def test_incoming_batch_labels_do_not_leak_into_features(spark):
    history = arrivals.History.of(create_silver_df(spark, THREE_PAYMENTS))

    def compute_features(label):
        batch_df = create_df(
            spark,
            [make_raw_row(txn_id, 4_000, is_fraud=label) for txn_id in ("a", "x", "y")],
            schema.RAW,
        )
        return collect_by_key(
            arrivals.arrival_features(
                arrivals.filter_new_payments(batch_df, history.payments), history
            )
        )

    baseline = compute_features(0)
    assert compute_features(1) == baseline
    assert (
        sorted(baseline),
        baseline["x"]["txn_count_1h"],
        baseline["x"]["user_txn_count"],
    ) == (["x", "y"], 4, 3)
