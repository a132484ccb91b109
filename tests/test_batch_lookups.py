"""Micro-batch lookups select only the history relevant to the batch's transactions."""

from unittest.mock import patch

import pytest

from tests.support import DAY, collect_by_key, make_bronze_row, create_silver_df, values
from txnrisk.functions import frames
from txnrisk.operators import arrivals
from txnrisk.sources.scratch import materialize


def test_late_transaction_loads_old_history_only_for_its_user(spark):
    history = [
        make_bronze_row("ann-old", 0),
        make_bronze_row("bo-old", 0, user_id="bo"),
        make_bronze_row("bo-recent", 55 * DAY, user_id="bo"),
    ]
    batch = [
        make_bronze_row("ann-late", DAY),
        make_bronze_row("bo-new", 60 * DAY, user_id="bo"),
    ]
    history, batch = (
        materialize(
            create_silver_df(spark, rows).select(*arrivals.ARRIVAL_SCHEMA.names),
            "silver",
        )
        for rows in (history, batch)
    )
    with patch.object(
        arrivals, "revised_velocity", wraps=arrivals.revised_velocity
    ) as velocity_spy:
        features_df = arrivals.arrival_features(batch, arrivals.History.of(history))
    assert set(collect_by_key(velocity_spy.call_args.args[0])) == {
        "ann-old",
        "ann-late",
        "bo-recent",
        "bo-new",
    }
    assert values(collect_by_key(features_df), "txn_count_7d") == {
        "ann-late": 2,
        "bo-new": 2,
    }


@pytest.mark.parametrize("groups", [3, 60])
def test_prefilter_keeps_high_cardinality_groups_and_filters_the_rest(
    spark, monkeypatch, groups
):
    monkeypatch.setattr(frames, "_MOST_BROADCAST_KEYS", 64)
    df = spark.range(100 * groups).selectExpr(
        "id", "id div 100 AS week", "id % 100 AS user"
    )
    retained_ids = set(
        collect_by_key(
            frames.prefilter_by_grouped_keys(
                df, df.filter("id < 80 OR user = 7"), "week", "user"
            ),
            "id",
        )
    )
    assert {*range(100), *range(7, 100 * groups, 100)} <= retained_ids
    assert len(retained_ids) < 100 + 10 * groups
