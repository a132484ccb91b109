"""Tests for metric publishing, the model quality gate and the serving table."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    timestamp_at,
    create_df,
    collect_by_key,
    collect_records,
    values,
)
from txnrisk import schema
from txnrisk.learning import gate
from txnrisk.plans.deployment import ServingTable, gate_runs
from txnrisk.queries import evaluation
from txnrisk.sources import run_store


def run(run_id, day=0, tenant="north", **overrides):
    return {
        "run_id": run_id,
        "tenant": tenant,
        "model_name": "risk",
        "started_at": timestamp_at(day * DAY),
    } | overrides


def test_gate_fails_closed(spark):
    auc_df = spark.sql(
        "VALUES (0.9D), (0.8999D), (NULL), (double('NaN')), (double('inf')) AS metrics(auc)"
    )
    decisions = [row[0] for row in auc_df.select(gate.decision(F.col("auc"))).collect()]
    assert decisions == [gate.DEPLOY] + [gate.REJECT] * 4


def test_gate_reads_published_metrics_and_republishing_overwrites_one_run(
    strained, tmp_path, caplog
):
    root = str(tmp_path / "metric store")
    metrics_schema = schema.struct(schema.RUN, schema.METRICS)
    published = [
        run("a", roc_auc=0.95),
        run("007", 1, "_odd/../ *:%+ö", roc_auc=0.91),
        run("undefined", 2),
    ]
    run_store.write_run_metrics(create_df(strained, published, metrics_schema), root)
    run_store.write_run_metrics(
        create_df(strained, [run("a", roc_auc=0.5)], metrics_schema), root
    )
    runs_df = create_df(strained, [*published, run("missing", 3)], schema.RUN)
    expected = {"a": 0.5, "007": 0.91, "undefined": 0, "missing": 0}
    metric_files_df = run_store.read_metric_files(strained, root)
    assert (
        values(
            collect_by_key(gate.read_run_metrics(runs_df, metric_files_df), "run_id"),
            "roc_auc",
        )
        == expected
    )
    stored_aucs = values(
        collect_by_key(run_store.read_run_metrics(strained, root), "run_id"), "roc_auc"
    )
    assert stored_aucs == {"a": 0.5, "007": 0.91, "undefined": None}
    decisions = collect_by_key(
        gate_runs(runs_df, metric_files_df, f"{root}/verdicts"), "run_id"
    )
    assert {run_id: row["model_auc"] for run_id, row in decisions.items()} == expected
    assert [run_id for run_id, row in decisions.items() if not row["file_found"]] == [
        "missing"
    ]
    assert {run_id for run_id, row in decisions.items() if not row["readable"]} == {
        "undefined",
        "missing",
    }
    assert "metrics of 2 runs could not be read" in caplog.text


def test_gate_rejects_all_runs_when_metric_store_is_empty(spark, tmp_path):
    runs_df = create_df(spark, [run("a")], schema.RUN)
    assert (
        gate.read_run_metrics(
            runs_df, run_store.read_metric_file(spark, str(tmp_path), "none")
        )
        .first()
        .roc_auc
        == 0
    )
    assert (
        gate.apply_quality_gate(
            runs_df, run_store.read_metric_files(spark, str(tmp_path))
        )
        .first()
        .decision
        == gate.REJECT
    )


def test_serves_latest_passing_run_regardless_of_deployment_order(spark, tmp_path):
    serving_table = ServingTable(spark, str(tmp_path))

    def deploy_run(run_id, day, auc):
        run_df = create_df(
            spark,
            [run(run_id, day, model_auc=auc)],
            schema.struct(schema.RUN, model_auc=schema.DOUBLE),
        )
        serving_table.deploy(
            run_df.withColumn("decision", gate.decision(F.col("model_auc")))
        )
        return [
            (row["run_id"], row["served_model"], row["deployments"])
            for row in collect_records(serving_table.read())
        ]

    assert deploy_run("failed", 0, 0.5) == []
    assert deploy_run("first", 1, 0.99) == [("first", "risk-20250902", 1)]
    assert deploy_run("weaker", 3, 0.91) == [("weaker", "risk-20250904", 2)]
    assert (
        deploy_run("failed-later", 4, 0.5)
        == deploy_run("first", 1, 0.99)
        == [("weaker", "risk-20250904", 2)]
    )


def test_run_metrics_match_gate_auc_for_every_run(spark, sample_dir):
    run_metrics = collect_by_key(
        evaluation.read_run_metrics(spark, sample_dir), "run_id"
    )
    assert values(run_metrics, "roc_auc") == values(
        collect_by_key(evaluation.quality_gate(spark, sample_dir), "run_id"),
        "model_auc",
    )
    assert (
        sum(row["true_positives"] is not None for row in run_metrics.values())
        > len(run_metrics) / 2
    )


# Intentionally malformed JSON values; these are not real metrics.
@pytest.mark.parametrize(
    "other_member, auc",
    [
        ("+INF", None),
        ("Infinity", None),
        ("-NaN", None),
        ('"\\NaN"', None),
        ("NaN", 0.95),
        ('{"a":1,"a":2}', 0.95),
    ],
)
def test_metric_parser_tolerates_only_bare_nan_and_duplicate_keys(
    spark, other_member, auc
):
    metric_files_df = create_df(
        spark,
        [{"body": f'{{"roc_auc":0.95,"f1":{other_member}}}'}],
        schema.METRIC_FILES,
    )
    assert gate.parse_metric_files(metric_files_df).select("roc_auc", "f1").first() == (
        auc,
        None,
    )
