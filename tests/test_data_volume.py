"""Tests that wide rows are not shuffled, merged data is read once, and stored tables are compressed."""

from unittest.mock import patch

from tests.support import (
    make_raw_row,
    create_df,
    collect_by_key,
    make_bronze_row,
    create_silver_df,
)
from txnrisk import schema
from txnrisk.operators.skew import HotKeys
from txnrisk.plans import incremental
from txnrisk.sources.commits import AppendTable, VersionedTable
from txnrisk.streaming.tables import VelocityStream

HISTORY = [make_bronze_row("of-ann", 0), make_bronze_row("of-bo", 10, user_id="bo")]


def test_refresh_filters_out_stale_rows_of_affected_users_before_shuffle(
    spark, tmp_path
):
    tables = incremental.CurrentTables(spark, str(tmp_path))
    tables.silver.replace(create_silver_df(spark, HISTORY), "history")
    tables.rebuild_gold("history")
    incremental.merge_delivery(
        tables.silver, create_df(spark, [make_raw_row("new")], schema.RAW), "monday"
    )
    with patch.object(
        HotKeys, "join", autospec=True, side_effect=HotKeys.join
    ) as join_spy:
        tables.update_gold("monday")
    [existing_df] = [
        call.args[1]
        for call in join_spy.call_args_list
        if call.args[4:] == ("left_anti",)
    ]
    assert set(collect_by_key(existing_df)) == {"of-bo"}


def test_velocity_reads_materialized_copy_of_merged_payments(spark, tmp_path):
    job = VelocityStream(spark, str(tmp_path))
    with patch.object(
        incremental, "revised_velocity", wraps=incremental.revised_velocity
    ) as velocity_spy:
        job.process(create_df(spark, HISTORY), "monday")
    input_files = velocity_spy.call_args.args[0].inputFiles()
    assert input_files and not any("/ledger/" in path for path in input_files)
    assert set(collect_by_key(job.result())) == {"of-ann", "of-bo"}


def test_versioned_table_uses_zstd_compression(spark, tmp_path):
    [path] = (
        VersionedTable(spark, str(tmp_path))
        .replace(spark.range(0, 3, 1, 1))
        .inputFiles()
    )
    assert path.endswith(".zstd.parquet")


def test_append_table_uses_zstd_compression(spark, tmp_path):
    df = spark.range(0, 3, 1, 1)
    table = AppendTable(spark, str(tmp_path), df.schema)
    table.append(df, "monday")
    [path] = table.read().inputFiles()
    assert path.endswith(".zstd.parquet")
