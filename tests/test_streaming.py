"""Tests for streaming jobs with out-of-order data and mid-batch failures."""

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    make_raw_row,
    create_df,
    collect_by_key,
    make_bronze_row,
    collect_records,
    create_silver_df,
    values,
)
from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.learning.forest import ServedModels, StoredModels
from txnrisk.operators.velocity import Reach
from txnrisk.plans.publishing import publish
from txnrisk.queries import streams
from txnrisk.sources.inputs import input_path, read_input
from txnrisk.sources.run_store import write_run_metrics
from txnrisk.streaming import monitors, rollout, scoring, tables
from txnrisk.streaming.job import (
    split_into_arbitrary_batches,
    split_into_time_ordered_batches,
)

# Flags a transaction when its user has made at least three in the past hour, including this one.
HOURLY_VELOCITY_TREE = {
    "model_id": 1,
    "boost_round": 1,
    "split_feature": [schema.FEATURES.index("txn_count_1h"), 0, 0],
    "split_value": [3.0, 0, 0],
    "left_child": [1, -1, -1],
    "right_child": [2, -1, -1],
    "node_value": [0, -2.0, 2.0],
}


@pytest.fixture(scope="module")
def models(spark):
    return StoredModels(create_df(spark, [HOURLY_VELOCITY_TREE], schema.MODEL_TREES))


def make_request(request_id, model_id=1, offset_seconds=0):
    return {
        "request_id": request_id,
        "received_at": timestamp_at(offset_seconds),
        "model_id": model_id,
        "payload": ",".join("9" * 25),
    }


def corrupt_parquet_data(path):
    """Zero out a Parquet file's data pages so its rows are unreadable but its footer statistics stay intact."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\0") + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink()


def feed(job, *batches):
    return job.replay(
        create_df(job.spark, rows, job.source_columns) for rows in batches
    )


def crash_and_resume_batch(job, rows):
    """Crash after the batch is written but before Spark commits it to the checkpoint, then restart the query."""
    original_process = job.process

    def process_and_crash(batch_df, batch_label):
        original_process(batch_df, batch_label)
        raise OSError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "process", process_and_crash)
        feed(job, rows)
    job.start(f"{job.root}/landing").awaitTermination()


def test_stale_rows_do_not_overwrite_updates_or_restore_deleted_rows(spark, tmp_path):
    job = tables.SilverStream(spark, str(tmp_path))
    crash_and_resume_batch(
        job,
        [
            make_bronze_row("fixed", loaded=9, amount=7.0),
            make_bronze_row("void", loaded=9, amount=0.0),
        ],
    )
    silver_rows = collect_by_key(
        feed(
            job,
            [
                make_bronze_row("fixed", loaded=1),
                make_bronze_row("void", loaded=1),
                make_bronze_row(None),
            ],
        )
    )
    assert {txn_id: row["amount"] for txn_id, row in silver_rows.items()} == {
        "fixed": 7.0
    }


def test_corrections_retract_previous_values_from_merchant_profile(spark, tmp_path):
    job = tables.MerchantProfileStream(spark, str(tmp_path))
    feed(
        job,
        [
            make_bronze_row("reported"),
            make_bronze_row("moved", merchant_id="inn", amount=30.0),
            make_bronze_row("void"),
        ],
    )
    corrections = [
        make_bronze_row("reported", is_fraud=1),
        make_bronze_row("moved", amount=30.0, is_fraud=None),
        make_bronze_row("void", amount=math.nan),
    ]
    crash_and_resume_batch(
        job, [row | {"ingestion_ts": timestamp_at(DAY)} for row in corrections]
    )
    assert [tuple(row.values()) for row in collect_records(job.result())] == [
        ("kiosk", 2, 20.0, 1.0)
    ]


def test_late_or_reassigned_transaction_updates_only_affected_windows(spark, tmp_path):
    job = tables.VelocityStream(spark, str(tmp_path))
    event_seconds = {
        "context": 3 * DAY,
        "moved": 9 * DAY,
        "reached": 10 * DAY,
        "last-reached": 17 * DAY,
    }
    event_seconds["beyond"] = 17 * DAY + 1
    feed(
        job,
        [make_bronze_row(txn_id, second) for txn_id, second in event_seconds.items()],
    )
    crash_and_resume_batch(
        job,
        [
            make_bronze_row("late", 10 * DAY),
            make_bronze_row("moved", 9 * DAY, loaded=99 * DAY, user_id="bo"),
        ],
    )
    counts = {
        txn_id: row["txn_count_7d"]
        for txn_id, row in collect_by_key(feed(job, [])).items()
    }
    assert counts == {
        "context": 1,
        "moved": 1,
        "reached": 3,
        "late": 3,
        "last-reached": 3,
        "beyond": 2,
    }
    assert set(collect_by_key(job.velocity.changes("batch-0000000001"))) == {
        "moved",
        "late",
        "reached",
        "last-reached",
    }


def test_velocity_is_independent_of_arrival_order(strained, odd_dir, tmp_path):
    batches = split_into_arbitrary_batches(
        read_input(strained, odd_dir, "transactions_raw"), count=2
    )
    velocity_df = tables.VelocityStream(strained, str(tmp_path)).replay(batches)
    assert_same_rows(
        collect_records(velocity_df),
        run_reference_sql(odd_dir, "user_velocity").to_pylist(),
    )


def test_hourly_counts_recover_from_crash_and_include_very_late_rows(spark, tmp_path):
    job = monitors.HourlyQualityStream(spark, str(tmp_path))
    crash_and_resume_batch(job, [make_bronze_row("a"), make_bronze_row("b", 900 * DAY)])
    hourly_stats = collect_by_key(
        feed(job, [make_bronze_row("c", 3_599.9, amount=-1.0)]), "window_start"
    )
    assert {
        start: (row["row_count"], row["avg_amount"])
        for start, row in hourly_stats.items()
    } == {
        timestamp_at(0): (2, 10),
        timestamp_at(900 * DAY): (1, 10),
    }


def test_requests_are_answered_exactly_once_after_crash(spark, models, tmp_path):
    job = monitors.EndpointStream(spark, str(tmp_path), models)
    crash_and_resume_batch(
        job, [make_request(1), make_request(1), make_request(2, None)]
    )
    stats_by_model = collect_by_key(
        feed(job, [make_request(1), make_request(3), make_request(4, None)]), "model_id"
    )
    assert sorted(collect_by_key(job.replies.read(), "request_id")) == [1, 2, 3, 4]
    assert {
        model_id: (row["requests"], row["rejected"], row["flagged"])
        for model_id, row in stats_by_model.items()
    } == {
        1: (2, 0, 2),
        None: (2, 2, 0),
    }


def test_late_transaction_triggers_rescoring_of_subsequent_transactions(
    spark, models, tmp_path
):
    job = scoring.FeedScoreStream(
        spark,
        str(tmp_path),
        create_silver_df(spark, [make_bronze_row("old", 0)]),
        models,
    )
    assert (
        collect_by_key(feed(job, [make_raw_row("new", 200), make_raw_row("old", 150)]))[
            "new"
        ]["prediction"]
        == 0
    )
    crash_and_resume_batch(job, [make_raw_row("late", 100), make_raw_row("new", 200)])
    assert {
        txn_id: row["prediction"]
        for txn_id, row in collect_by_key(job.result()).items()
    } == {"new": 1, "late": 0}


def create_alert_stream(spark, models, tmp_path):
    history_df = create_silver_df(spark, [make_bronze_row("old", 0)])
    return scoring.ArrivalAlertStream(
        spark, str(tmp_path), history_df, models, DAY, min_witnesses=3
    )


def test_alerts_are_final_and_state_is_bounded(spark, models, tmp_path):
    job = create_alert_stream(spark, models, tmp_path)
    feed(job, [make_raw_row("second", 200), make_raw_row("ancient", -DAY - 1)])
    crash_and_resume_batch(
        job,
        [
            make_raw_row("a-bit-late", 100),
            make_raw_row("fourth", 300),
            make_raw_row("second", 200),
        ],
    )
    later_rows = [
        make_raw_row(f"weeks-on-{user_id}", 30 * DAY, user_id=user_id)
        for user_id in ("bo", "cy")
    ]
    feed(
        job, [*later_rows, make_raw_row("wrong-clock", timestamp="9999-01-01 00:00:00")]
    )
    assert job.progress().watermark == timestamp_at(29 * DAY).timestamp()
    assert job.progress().open_batches == {
        "batch-0000000002": timestamp_at(31 * DAY).timestamp()
    }
    decisions = collect_by_key(
        feed(
            job,
            [
                make_raw_row("too-late", 400),
                make_raw_row("fourth", 300),
                make_raw_row("ancient", -DAY - 1),
            ],
        )
    )
    assert {
        txn_id: (row["status"], row["txn_count_1h"])
        for txn_id, row in decisions.items()
    } == {
        "second": ("cleared", 2),
        "a-bit-late": ("cleared", 2),
        "fourth": ("alert", 4),
        "weeks-on-bo": ("cleared", 1),
        "weeks-on-cy": ("cleared", 1),
        "wrong-clock": ("cleared", 1),
        "ancient": ("too_late", None),
        "too-late": ("too_late", None),
    }
    assert [txn_id for txn_id, row in decisions.items() if row["future_dated"]] == [
        "wrong-clock"
    ]


def test_single_future_dated_event_does_not_suppress_later_alerts(
    spark, models, tmp_path
):
    """An event 60 days ahead of the stream's event time is future-dated even if it is in the past by wall-clock time."""
    on_time_rows = [make_raw_row(f"on-time{i}", 100 * i) for i in (1, 2, 3)]
    decisions = collect_by_key(
        feed(
            create_alert_stream(spark, models, tmp_path),
            [make_raw_row("ahead", 60 * DAY)],
            on_time_rows,
        )
    )
    assert {
        txn_id: (row["status"], row["future_dated"])
        for txn_id, row in decisions.items()
    } == {
        "ahead": ("cleared", True),
        "on-time1": ("cleared", False),
        "on-time2": ("alert", False),
        "on-time3": ("alert", False),
    }


def test_clock_skew_in_gateway_log_does_not_mark_on_time_transactions_late(
    spark, models, larger_sample_dir, tmp_path
):
    arrivals_df = spark.read.parquet(
        input_path(larger_sample_dir, "transaction_arrivals")
    )
    job = scoring.ArrivalAlertStream(
        spark, str(tmp_path), create_silver_df(spark, []), models
    )
    decisions = collect_by_key(
        job.replay(split_into_time_ordered_batches(arrivals_df, "arrived_at"))
    )
    delay = F.unix_seconds("arrived_at") - F.unix_seconds(
        utc.parse_timestamp("timestamp")
    )
    delays = dict(arrivals_df.groupBy("transaction_id").agg(F.max(delay)).collect())
    too_late_ids = [
        txn_id for txn_id, row in decisions.items() if row["status"] == scoring.TOO_LATE
    ]
    assert (
        too_late_ids
        and min(delays[txn_id] for txn_id in too_late_ids) > scoring.ALLOWED_LATENESS
    )
    future_dated_ids = [
        txn_id for txn_id, row in decisions.items() if row["future_dated"]
    ]
    assert future_dated_ids and all(
        decisions[txn_id]["probability"] is not None for txn_id in future_dated_ids
    )


def test_alerts_match_batch_scores_for_time_ordered_transactions(
    spark, sample_dir, monkeypatch
):
    expected = {
        row["transaction_id"]: row
        for row in run_reference_sql(sample_dir, "stream_score_feed").to_pylist()
    }
    assert set(collect_by_key(streams.stream_arrival_alerts(spark, sample_dir))) == set(
        expected
    )
    monkeypatch.setattr(
        streams,
        "in_stored_order",
        lambda df: split_into_time_ordered_batches(
            df, utc.parse_timestamp("timestamp")
        ),
    )
    actual = collect_by_key(streams.stream_arrival_alerts(spark, sample_dir))
    assert set(actual) == set(expected)
    users_with_late_rows = {
        row["user_id"] for row in actual.values() if row["status"] == scoring.TOO_LATE
    }
    comparable_ids = [
        txn_id
        for txn_id, row in actual.items()
        if row["user_id"] not in users_with_late_rows
    ]
    columns = ("transaction_id", "txn_count_1h", "txn_count_24h", "probability")
    assert users_with_late_rows and comparable_ids
    actual_rows, expected_rows = (
        [
            {column: rows[txn_id][column] for column in columns}
            for txn_id in comparable_ids
        ]
        for rows in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows)


def test_batch_with_old_and_new_transactions_skips_intervening_week_partitions(
    spark, tmp_path
):
    job = tables.VelocityStream(spark, str(tmp_path))
    feed(job, [make_bronze_row(f"pay{day:03d}", day * DAY) for day in range(100)])
    intervening_weeks = range(
        int(timestamp_at(25 * DAY).timestamp()) // utc.WEEK,
        int(timestamp_at(85 * DAY).timestamp()) // utc.WEEK,
    )
    partition_files = [
        path
        for week in intervening_weeks
        for path in tmp_path.glob(f"ledger/*/week={week}/*.parquet")
    ]
    assert len(partition_files) >= len(intervening_weeks)
    for path in partition_files:
        corrupt_parquet_data(path)
    feed(
        job,
        [make_bronze_row("pay005-late", 5 * DAY), make_bronze_row("pay100", 100 * DAY)],
    )
    updated_counts = values(
        collect_by_key(job.velocity.changes("batch-0000000001")), "txn_count_7d"
    )
    assert updated_counts == {
        f"pay{day:03d}": min(day, 7) + 2 for day in range(5, 13)
    } | {"pay005-late": 7, "pay100": 8}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job.ledger.read().collect()


def test_transaction_moved_between_weeks_exists_only_in_current_partition(
    spark, tmp_path
):
    silver_table = tables.SilverStream(spark, str(tmp_path)).silver
    for version, (day, amount) in enumerate(
        [(0, 1.0), (20, 2.0), (40, 0.0), (0, 3.0), (60, 4.0)]
    ):
        silver_table.merge(
            create_df(
                spark, [make_bronze_row("restless", day * DAY, version, amount=amount)]
            ),
            f"version{version}",
        )
        assert [row["amount"] for row in collect_records(silver_table.read())] == (
            [amount] if amount else []
        )
    assert silver_table.read(
        Reach.of(create_df(spark, [make_bronze_row("other", 0)]))
    ).isEmpty()
    assert silver_table.change_counts("version4") == {
        "inserted": 0,
        "replaced": 1,
        "deleted": 0,
    }


def test_running_stream_loads_newly_published_model(spark, tmp_path):
    trees_path = str(tmp_path / "trees")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = monitors.EndpointStream(spark, str(tmp_path), ServedModels(spark, trees_path))
    query = job.start(str(landing_dir), every="0 seconds")
    try:
        for request_id, node_values in enumerate(([0, -2.0, 2.0], [0, 2.0, -2.0])):
            publish(
                create_df(
                    spark,
                    [HOURLY_VELOCITY_TREE | {"node_value": node_values}],
                    schema.MODEL_TREES,
                ),
                trees_path,
            )
            create_df(
                spark, [make_request(request_id)], schema.ENDPOINT_REQUESTS
            ).write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(collect_by_key(job.replies.read(), "request_id"), "prediction") == {
        0: 1,
        1: 0,
    }


def test_rollout_serves_only_releases_that_pass_gate_from_their_start_time(
    spark, tmp_path
):
    root = str(tmp_path)
    metrics_schema = schema.struct(rollout.RELEASE, schema.METRICS)
    candidates = {
        "no-metrics": (10, 3, None),
        "too-weak": (20, 3, 0.8999),
        "passes": (30, 2, 0.9),
    }
    releases = [
        {
            "run_id": run_id,
            "tenant": "north",
            "model_name": "risk",
            "started_at": timestamp_at(second),
        }
        | {"model_id": model_id, "roc_auc": auc}
        for run_id, (second, model_id, auc) in candidates.items()
    ]
    write_run_metrics(create_df(spark, releases[1:], metrics_schema), root)
    serving_log = rollout.ServingLog(spark, root)
    serving_log.begin_with(1)
    trees_df = create_df(
        spark,
        [HOURLY_VELOCITY_TREE | {"model_id": model_id} for model_id in (1, 2, 3)],
        schema.MODEL_TREES,
    )
    job = rollout.RolloutStream(
        spark,
        root,
        StoredModels(trees_df),
        serving_log,
        create_df(spark, releases, rollout.RELEASE),
    )
    crash_and_resume_batch(
        job, [make_request(second, None, second) for second in (15, 29, 30)]
    )
    responses = collect_by_key(
        feed(job, [make_request(second, 3, second) for second in (25, 30, 40)]),
        "request_id",
    )
    assert values(responses, "served_model_id") == {15: 1, 25: 1, 29: 1, 30: 2, 40: 2}
