"""Tests for table storage: round trips, replacement, retries and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_records
from txnrisk.plans.publishing import publish
from txnrisk.schema import LONG, STRING, struct
from txnrisk.sources import export, files, layers, scratch
from txnrisk.sources.commits import (
    DELETED_COLUMN,
    AppendTable,
    MergeTable,
    VersionedTable,
)

KEY_VALUE_SCHEMA = struct(key=STRING, value=LONG)


def create_key_value_df(spark, values: dict):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def create_failing_df(spark):
    return spark.range(40, numPartitions=40).select(
        F.when(F.col("id") < 39, 0).otherwise(F.raise_error("stopped"))
    )


def collect_as_dict(df) -> dict:
    records = collect_records(df)
    assert len({row["key"] for row in records}) == len(records)
    return {row["key"]: row["value"] for row in records}


def test_append_is_idempotent_for_any_batch_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_as_dict(table.read()) == {}
    batch_names = ["plain", "_hidden/../*:%=ö"]
    for batch_name in batch_names:
        assert table.append(create_key_value_df(spark, {batch_name: 1}), batch_name)
        assert not table.append(create_key_value_df(spark, {batch_name: 2}), batch_name)
    assert sorted(table.loaded()) == sorted(batch_names)
    assert collect_as_dict(table.read()) == dict.fromkeys(batch_names, 1)


def test_uncommitted_append_files_are_ignored_and_not_duplicated_on_retry(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    create_key_value_df(spark, {"a": 1}).write.parquet(table.folder("monday"))
    assert table.loaded() == []
    assert table.append(create_key_value_df(spark, {"a": 1, "b": 2}), "monday")
    assert collect_as_dict(table.read()) == {"a": 1, "b": 2}


@pytest.mark.parametrize("other_rows", [0, 5_000])
def test_merge_applies_upserts_and_deletes_and_compaction_skips_large_snapshot(
    spark, tmp_path, other_rows
):
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    expected = {"a": 0, None: 0, "z": 0} | {str(i): i for i in range(other_rows)}
    table.replace(create_key_value_df(spark, expected), "start")
    steps = [
        ({"a": 1, "b": 1}, ["z"]),
        ({None: 2}, ["a"]),
        ({"a": 3}, ["b", "never"]),
        ({}, []),
        ({"c": 5}, [None]),
    ]
    for i, (upserts, deleted_keys) in enumerate(steps):
        table.merge(
            create_key_value_df(spark, upserts),
            f"step-{i}",
            create_key_value_df(spark, dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert collect_as_dict(table.read()) == expected
    table.merge(create_key_value_df(spark, {"a": 99}), "step-0")
    assert collect_as_dict(table.read()) == expected
    assert table.superseded_folders()[0].endswith("step-0" if other_rows else "start")
    matched_rows = collect_records(
        table.lookup(create_key_value_df(spark, dict.fromkeys(["a", "z", "unseen"])))
    )
    assert {row["key"]: row[DELETED_COLUMN] for row in matched_rows} == {
        "a": False,
        "z": True,
    }


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_key_value_df(spark, {"a": 1}), "start")
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.raise_error("stopped").cast("long").alias("value")
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df, "next")
    assert collect_as_dict(table.read()) == {"a": 1}
    table.merge(create_key_value_df(spark, {"a": 2}), "next")
    assert collect_as_dict(table.read()) == {"a": 2}


def test_layer_creation_is_idempotent_and_replace_overwrites_schema(spark, tmp_path):
    lakehouse = layers.Lakehouse(spark, str(tmp_path), "replaced_")
    lakehouse.replace(layers.BRONZE, spark.range(5))
    lakehouse.replace(layers.BRONZE, create_key_value_df(spark, {"a": 1}))
    database_names = layers.create_layers(spark, lakehouse.root, lakehouse.prefix)
    assert collect_records(lakehouse.read(layers.BRONZE)) == [{"key": "a", "value": 1}]
    locations = [spark.catalog.getDatabase(name).locationUri for name in database_names]
    assert locations == [f"{lakehouse.root}/{layer.name}" for layer in layers.LAYERS]


def test_export_overwrites_directory_and_load_ignores_non_parquet_files(
    spark, tmp_path
):
    export.export_parquet(
        spark.range(100, 200, numPartitions=9), str(tmp_path), files=None
    )
    export.export_parquet(spark.range(50, numPartitions=9), str(tmp_path))
    (tmp_path / "notes.txt").write_text("not data")
    assert len(list(tmp_path.glob("*.parquet"))) == 4
    loaded_df = export.load_training_set(spark, str(tmp_path), required=["id"])
    assert sorted(row["id"] for row in collect_records(loaded_df)) == list(range(50))


@pytest.mark.parametrize("lacking", ["amount", "is_fraud"])
def test_load_rejects_missing_column_in_any_file_but_allows_all_null_column(
    spark, tmp_path, lacking
):
    df = spark.range(5).selectExpr(
        "id", "double(id) AS amount", "int(id % 2) AS is_fraud"
    )
    required_columns = ["amount", "is_fraud"]
    df.write.mode("append").parquet(str(tmp_path))
    df.withColumn(lacking, F.when(F.lit(False), F.col(lacking))).write.mode(
        "append"
    ).parquet(str(tmp_path))
    assert (
        export.load_training_set(spark, str(tmp_path), required_columns).count() == 10
    )
    df.drop(lacking).write.mode("append").parquet(str(tmp_path))
    with pytest.raises(ValueError, match=f"parquet lacks the columns {lacking}$"):
        export.load_training_set(spark, str(tmp_path), required_columns)
    with pytest.raises(ValueError, match="is_night"):
        export.load_training_set(spark, str(tmp_path))


def test_layer_stays_readable_during_replace_and_after_failed_write(spark, house):
    house.replace(layers.GOLD, create_key_value_df(spark, {"a": 1}))
    snapshot_df = house.read(layers.GOLD)
    with pytest.raises(PySparkException):
        house.replace(layers.GOLD, create_failing_df(spark))
    assert collect_as_dict(house.read(layers.GOLD)) == {"a": 1}
    with layers.replacing_table(
        spark.range(2), house.table_name(layers.GOLD), house.location(layers.GOLD)
    ):
        assert collect_as_dict(house.read(layers.GOLD)) == {"a": 1}
    assert collect_records(house.read(layers.GOLD).orderBy("id")) == [
        {"id": 0},
        {"id": 1},
    ]
    assert collect_as_dict(snapshot_df) == {"a": 1}


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    publish(create_key_value_df(spark, {"a": 1}), table.path)
    with pytest.raises(PySparkException):
        publish(create_failing_df(spark), table.path)
    assert collect_as_dict(table.read()) == {"a": 1}
    publish(create_key_value_df(spark, {"b": 2}), table.path)
    assert collect_as_dict(table.read()) == {"b": 2}


def get_data_dir(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_materialize_result_deletes_intermediates_and_keeps_result_and_input(spark):
    input_df = scratch.materialize(spark.range(4), "test")
    intermediate_dirs = []

    def double_ids():
        df = scratch.materialize(input_df.selectExpr("2 * id AS id"), "test")
        scratch.release(scratch.materialize(df, "test"))
        intermediate_dirs.append(get_data_dir(df))
        return df

    def increment_doubled_ids():
        df = scratch.materialize_result(double_ids, "test")
        intermediate_dirs.append(get_data_dir(df))
        return df.selectExpr("id + 1 AS id")

    result_df = scratch.materialize_result(increment_doubled_ids, "test")
    assert [data_dir.exists() for data_dir in intermediate_dirs] == [False, False]
    assert (
        sorted(row.id for row in result_df.collect()) == [1, 3, 5, 7]
        and input_df.count() == 4
    )


def test_intermediates_are_deleted_on_exit_and_release_rejects_non_scratch_tables(
    spark, tmp_path
):
    scratch.get_checkpoint_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    initial_files = set(checkpoint_dir.rglob("part-*"))
    with scratch.materialized(spark.range(3), "test") as df, scratch.checkpointed(
        df
    ) as checkpointed_df:
        data_dir = get_data_dir(df)
        assert (
            checkpointed_df.count() == 3
            and data_dir.exists()
            and set(checkpoint_dir.rglob("part-*")) > initial_files
        )
    assert (
        not data_dir.exists() and set(checkpoint_dir.rglob("part-*")) == initial_files
    )
    with pytest.raises(KeyError):
        scratch.release(publish(spark.range(3), str(tmp_path)))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3), "test").inputFiles()
    assert paths and all(scratch.get_checkpoint_dir(spark) in path for path in paths)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    cluster_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:///shared"},
        sparkContext=cluster_context,
    )
    assert (
        [scratch.get_checkpoint_dir(configured_session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
