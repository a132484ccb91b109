"""Tests for incremental loads and merges: change counts, preservation of unaffected rows, and idempotency."""

from datetime import date
from unittest.mock import patch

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
from txnrisk import cli, schema
from txnrisk.operators.features import build_gold
from txnrisk.operators.profiles import user_profile
from txnrisk.plans import incremental, landing, publishing
from txnrisk.sources.export import load_training_set
from txnrisk.sources.inputs import read_input

HISTORY = [
    make_bronze_row("kept", 0),
    make_bronze_row("moved", 10, amount=900.0, merchant_id="mall"),
    make_bronze_row("voided", 20, user_id="bo"),
    make_bronze_row("same-shop", 30, user_id="cy"),
    make_bronze_row("elsewhere", 40, user_id="di", merchant_id="inn"),
]
INCOMING_BATCH = [
    make_raw_row("moved", 10, user_id="ed", currency=None),
    make_raw_row("voided", amount=0.0),
    make_raw_row("never-stored", amount=0.0),
    make_raw_row("late", -5),
    make_raw_row("late", -5),
]


@pytest.fixture
def silver(spark, tmp_path):
    table = incremental.SilverTable(spark, str(tmp_path / "silver"))
    table.replace(create_silver_df(spark, HISTORY), "history")
    return table


def spy_on_reads(table):
    return patch.object(table, "read", wraps=table.read)


def test_merge_reports_counts_and_timestamps_only_changed_rows(spark, silver):
    before = collect_by_key(silver.read())
    counts = incremental.merge_delivery(
        silver, create_df(spark, INCOMING_BATCH, schema.RAW), "monday"
    )
    after = collect_by_key(silver.read())
    assert counts == {"inserted": 1, "replaced": 1, "deleted": 1}
    assert after["kept"] == before["kept"] and "voided" not in after
    assert after["moved"]["currency"] is None
    assert (
        after["moved"]["ingestion_ts"]
        == after["late"]["silver_ts"]
        > before["kept"]["silver_ts"]
    )


def test_downstream_updates_are_idempotent_and_rewrite_only_affected_rows(
    spark, silver, tmp_path
):
    tables = incremental.CurrentTables(spark, str(tmp_path))
    gold, profiles = tables.gold, tables.user_profiles
    tables.rebuild_gold("history", as_of=timestamp_at(0))
    for batch_id in ("monday", "monday-sent-again"):
        incremental.merge_delivery(
            silver, create_df(spark, INCOMING_BATCH, schema.RAW), batch_id
        )
        with spy_on_reads(tables.silver) as silver_reads, spy_on_reads(
            gold
        ) as gold_reads:
            tables.update_gold(batch_id)
        assert silver_reads.call_count == gold_reads.call_count == 1
    gold_rows = collect_records(gold.read())
    assert_same_rows(
        gold_rows, collect_records(build_gold(silver.read())), ignore=["gold_ts"]
    )
    assert [
        row["transaction_id"] for row in gold_rows if row["gold_ts"] == timestamp_at(0)
    ] == ["elsewhere"]
    assert_same_rows(
        collect_records(profiles.read()), collect_records(user_profile(silver.read()))
    )
    assert set(collect_by_key(profiles.changes("monday"), "user_id")) == {
        "ann",
        "bo",
        "ed",
    }


def test_merge_command_initializes_tables_and_is_idempotent(spark, tmp_path):
    source_path = str(tmp_path / "upload")
    root = str(tmp_path / "tables")
    create_df(spark, INCOMING_BATCH, schema.RAW).write.parquet(source_path)
    for _ in range(2):
        cli.main(["merge", source_path, "--root", root, "--delivery-id", "monday"])
    tables = incremental.CurrentTables(spark, root)
    assert [
        row["ingestion_source"] for row in collect_records(tables.bronze.read())
    ] == ["upload"] * len(INCOMING_BATCH)
    assert set(collect_by_key(tables.gold.read())) == {"moved", "late"}
    assert set(collect_by_key(tables.user_profiles.read(), "user_id")) == {"ann", "ed"}


def test_merged_tables_support_export_training_and_stream_scoring(
    spark, sample_dir, tmp_path
):
    root = str(tmp_path / "tables")
    landing_path = str(tmp_path / "arriving")
    cli.main(
        [
            "merge",
            f"{sample_dir}/transaction_feed.parquet",
            "--root",
            root,
            "--delivery-id",
            "monday",
        ]
    )
    cli.main(["export", "--root", root])
    gold = incremental.CurrentTables(spark, root).gold
    assert collect_by_key(load_training_set(spark, f"{root}/export")) == collect_by_key(
        gold.read()
    )
    cli.main(
        [
            "train",
            f"{root}/export",
            "--root",
            root,
            "--n-trees",
            "1",
            "--max-depth",
            "2",
        ]
    )
    assert (tmp_path / "tables" / "models").exists()
    create_df(spark, [make_raw_row("new")], schema.RAW).write.parquet(landing_path)
    input_args = [
        "--silver",
        f"{root}/silver",
        "--models",
        f"{sample_dir}/model_trees.parquet",
    ]
    cli.main(
        [
            "stream",
            "scores",
            landing_path,
            "--root",
            str(tmp_path / "stream"),
            *input_args,
        ]
    )
    assert set(
        collect_by_key(
            spark.read.parquet(str(tmp_path / "stream" / "scores" / "*-changes-*"))
        )
    ) == {"new"}


def test_landing_load_quarantines_bad_lines_verbatim_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    lines_df = read_input(spark, odd_dir, "feed_lines")
    loader = landing.LandingLoader(spark, str(tmp_path))
    loader.load(lines_df, "monday")
    loader.load(lines_df, "monday")
    source, valid, quarantined = (
        collect_by_key(df, "line_id")
        for df in (lines_df, loader.bronze.read(), loader.quarantine.read())
    )
    assert sorted([*valid, *quarantined]) == sorted(source)
    assert quarantined and all(
        row["line"] == source[line_id]["line"] for line_id, row in quarantined.items()
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def backfill(rows, dates=None):
        snapshots_df = publishing.backfill_merchant_profiles(
            create_df(spark, rows), str(tmp_path), dates
        )
        return {
            snapshot_date.day: row["merchant_txn_count"]
            for snapshot_date, row in collect_by_key(
                snapshots_df, "snapshot_date"
            ).items()
        }

    rows = [make_bronze_row(f"day{n}", n * DAY) for n in range(3)]
    assert backfill(rows) == {1: 1, 2: 2, 3: 3}
    assert backfill([*rows, make_bronze_row("found-later", 0)], [date(2025, 9, 2)]) == {
        1: 1,
        2: 3,
        3: 3,
    }
    voided = [row | {"amount": 0.0} for row in rows]
    assert backfill(voided, [date(2025, 9, 2)]) == {1: 1, 3: 3}
    assert backfill(voided) == {}


def test_republishing_overwrites_table(spark, tmp_path):
    publishing.publish(spark.range(5), str(tmp_path))
    assert collect_records(publishing.publish(spark.range(7, 8), str(tmp_path))) == [
        {"id": 7}
    ]
