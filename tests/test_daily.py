"""Tests for the daily pipeline and the CLI, using synthetic transactions."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.invented_payments import generate_transactions
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_raw_row,
    create_df,
    collect_by_key,
    collect_records,
)
from txnrisk import cli, schema
from txnrisk.learning import gate
from txnrisk.learning.classifier import Settings
from txnrisk.operators.ingest import parse_event_time
from txnrisk.plans import daily, layers
from txnrisk.plans.deployment import ServingTable
from txnrisk.plans.reports import read_run_reports
from txnrisk.plans.training import Run
from txnrisk.queries.layers import daily_run, daily_run_reports
from txnrisk.sources import run_store
from txnrisk.sources.commits import VersionedTable
from txnrisk.sources.layers import GOLD, SILVER, Lakehouse

IMMEDIATE_RETRY = daily.Retry(delay=0)


@pytest.fixture
def delivery(spark):
    rows = [make_raw_row("a", is_fraud=1)] * 2 + [
        make_raw_row("b", is_fraud=None),
        make_raw_row("c", amount=None),
    ]
    return create_df(spark, rows, schema.RAW)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory.removeprefix("file:")).rglob("*")
    }


def test_generated_transactions_match_expected_distributions(spark):
    transactions_df = parse_event_time(
        generate_transactions(spark, rows=20_000, users=100, merchants=50)
    )
    summary_df = transactions_df.groupBy("is_fraud").agg(
        F.count_distinct("transaction_id").alias("rows"),
        F.median("amount").alias("amount"),
        F.avg("is_foreign").alias("foreign"),
        F.sort_array(F.collect_set(F.hour("timestamp"))).alias("hours"),
        F.array(
            *(
                F.count_distinct(key)
                for key in ("user_id", "merchant_id", F.to_date("timestamp"))
            )
        ).alias("spread"),
    )
    legit, fraud = (collect_by_key(summary_df, "is_fraud")[label] for label in (0, 1))
    assert (legit["rows"] + fraud["rows"], legit["spread"]) == (20_000, [100, 50, 90])
    assert (legit["hours"], fraud["hours"]) == (list(range(6, 23)), [0, 1, 2, 3, 23])
    assert (legit["amount"], legit["foreign"]) == pytest.approx((54.6, 0.5), rel=0.05)
    assert (fraud["rows"], fraud["amount"], fraud["foreign"]) == pytest.approx(
        (400, 2_750, 1), rel=0.15
    )


def test_generated_transactions_depend_on_seed_not_row_count(spark):
    small_sample = collect_by_key(generate_transactions(spark, rows=50))
    assert (
        small_sample.items()
        <= collect_by_key(generate_transactions(spark, rows=500)).items()
    )
    assert small_sample != collect_by_key(generate_transactions(spark, rows=50, seed=1))


def test_layer_jobs_report_row_and_null_counts(house, delivery):
    bronze = layers.build_bronze(house, delivery, "test")
    silver = layers.refresh_silver(house)
    gold = layers.refresh_gold(house)
    assert [
        (report.rows_read, report.rows_written, report.fraud_rows)
        for report in (bronze, silver, gold)
    ] == [
        (4, 4, 2),
        (4, 2, 1),
        (2, 2, 1),
    ]
    assert (
        bronze.null_counts["amount"],
        silver.null_counts["amount"],
        silver.null_counts["is_fraud"],
    ) == (1, 0, 1)


def test_empty_batch_produces_empty_layers(house, delivery):
    attempts = daily.refresh_layers(
        house, delivery.limit(0), "test", "monday", retry=IMMEDIATE_RETRY
    )
    assert [
        row["row_count"]
        for row in collect_records(daily.refresh_report(house, attempts))
    ] == [0] * 4


def test_failed_refresh_resumes_in_new_catalog_and_matches_clean_run(
    spark, house, delivery, monkeypatch
):
    def refresh(lakehouse, run_id="monday", **options):
        return list(
            daily.refresh_layers(
                lakehouse, delivery, "test", run_id, retry=IMMEDIATE_RETRY, **options
            ).values()
        )

    def fail_after_partial_write(lakehouse):
        calls.append(lakehouse)
        lakehouse.replace(GOLD, spark.range(1))
        raise OSError("lost the cluster")

    calls, original = [], house
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(layers, "refresh_gold", fail_after_partial_write)
        refresh(original)
    assert len(calls) == 2 and not get_file_mtimes(original.export_folder)

    house = Lakehouse(spark, original.root, f"{original.prefix}resumed_")
    silver_mtimes = get_file_mtimes(original.location(SILVER))
    assert refresh(house) == [1, 1, 2, 2]
    assert get_file_mtimes(house.location(SILVER)) == silver_mtimes
    all_mtimes = get_file_mtimes(house.root)
    resumed_rows = collect_records(house.read(GOLD))
    assert refresh(house) == [1, 1, 2, 2] and get_file_mtimes(house.root) == all_mtimes

    assert refresh(house, "tuesday") == [1, 1, 1, 1]
    assert_same_rows(
        resumed_rows, collect_records(house.read(GOLD)), ignore=["gold_ts"]
    )
    assert refresh(house, "monday", stop_after="bronze") == [3]


def test_retries_step_after_transient_failure():
    divisors = iter([0, 1])
    assert IMMEDIATE_RETRY.run("divide", lambda: 6 / next(divisors)) == 6


def test_pipeline_deploys_and_scores_only_when_model_passes_gate(
    spark, tmp_path, capsys
):
    source_path, noisy_path, root = (
        str(tmp_path / name) for name in ("delivery", "noise", "lake")
    )
    generate_transactions(
        spark, rows=2_000, users=5, merchants=5, fraud_rate=0.1
    ).write.parquet(source_path)
    cli.main(
        [
            "daily",
            source_path,
            "--root",
            root,
            "--run-id",
            "good",
            "--n-trees",
            "2",
            "--retry-delay",
            "0",
        ]
    )
    assert gate.DEPLOY in capsys.readouterr().out
    scored_count = (
        VersionedTable(spark, f"{root}/served/default/card_risk/scores").read().count()
    )
    assert scored_count == spark.table("gold.fraud_features").count() > 0
    assert (
        VersionedTable(spark, f"{root}/served/default/card_risk/trees").read().count()
        == 2
    )

    served_mtimes = get_file_mtimes(f"{root}/served")
    spark.read.parquet(source_path).withColumn(
        "is_fraud", F.expr("int(hash(transaction_id) % 5 = 0)")
    ).write.parquet(noisy_path)
    settings = Settings(n_trees=2, max_depth=2)
    result = daily.run_pipeline(
        spark, noisy_path, root, Run("bad"), settings, retry=IMMEDIATE_RETRY
    ).first()
    assert (result.bronze_rows, result.decision, result.scored_rows) == (
        2_000,
        gate.REJECT,
        0,
    )
    assert (
        result.silver_rows == result.gold_rows == result.train_rows + result.test_rows
    )
    assert [
        row["run_id"] for row in collect_records(ServingTable(spark, root).read())
    ] == ["good"]
    assert get_file_mtimes(f"{root}/served") == served_mtimes

    model_mtimes = get_file_mtimes(f"{root}/models")
    report_mtimes = get_file_mtimes(f"{root}/reports/good")
    assert (
        daily.run_pipeline(
            spark, noisy_path, root, Run("bad"), settings, retry=IMMEDIATE_RETRY
        ).first()
        == result
    )
    assert (
        get_file_mtimes(f"{root}/models") == model_mtimes
        and get_file_mtimes(f"{root}/reports/good") == report_mtimes
    )
    assert read_run_reports(spark, root, "bad").select("report").distinct().count() == 5
    record = run_store.read_run_record(spark, root, "bad").first()
    for key in (record.factory_metrics_path, record.experiment_metrics_path):
        assert (
            json.loads(Path(run_store.object_path(root, key)).read_text())["roc_auc"]
            == result.roc_auc
        )


def test_daily_run_summary_matches_reports(spark, sample_dir):
    settings = Settings(n_trees=2, max_depth=3)
    databases = spark.catalog.listDatabases()
    result = daily_run(spark, sample_dir, settings).first()
    layer_counts = {
        row["layer"]: row["row_count"]
        for row in run_reference_sql(
            sample_dir, "daily_refresh_with_restart"
        ).to_pylist()
    }
    assert (result.bronze_rows, result.gold_rows) == (
        layer_counts["bronze"],
        layer_counts["gold"],
    )
    assert result.scored_rows == (result.gold_rows if result.roc_auc >= 0.9 else 0)

    rows = collect_records(daily_run_reports(spark, sample_dir, settings))
    measures = {
        (row["report"], row["row_key"], row["measure"]): (
            row["data_value"],
            row["model_value"],
        )
        for row in rows
    }
    assert len(measures) == len(rows) and spark.catalog.listDatabases() == databases
    assert measures["raw_quality_profile", "", "total_transactions"] == (
        result.bronze_rows,
        None,
    )
    assert measures["raw_quality_profile", "", "latest_txn"][0] > 1.7e9
    assert measures["classification_report", "macro avg", "support"] == (
        result.test_rows,
        None,
    )
    assert measures["classification_report", "accuracy", "precision"] == (None, None)
    assert measures["classification_report", "legit", "recall"][1] > 0.5
    for report, layer in zip(
        ("label_distribution", "segment_summary", "feature_summary"), layer_counts
    ):
        counts = [
            row["data_value"]
            for row in rows
            if (row["report"], row["measure"]) == (report, "count")
        ]
        assert sum(counts) == layer_counts[layer]
    assert ("segment_summary", "null|0|0", "count") in measures


def test_cli_runs_queries_and_streams(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "label_distribution",
            sample_dir,
            "--output",
            str(tmp_path / "labels"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "labels")).columns == ["is_fraud", "count"]
    spark.read.parquet(f"{sample_dir}/transactions_raw.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    cli.main(["stream", "quality", str(tmp_path / "landing"), "--root", str(tmp_path)])
    assert get_file_mtimes(str(tmp_path / "hourly_quality"))
    with pytest.raises(SystemExit, match="--silver and --models"):
        cli.main(
            ["stream", "alerts", str(tmp_path / "landing"), "--root", str(tmp_path)]
        )
