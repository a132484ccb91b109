"""Tests that hot keys are distributed across tasks and query plans avoid operators that do not scale."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, collect_records
from txnrisk.functions.frames import prefilter_by_keys
from txnrisk.learning import metrics
from txnrisk.operators import network, profiles, running
from txnrisk.operators.cleaning import build_silver
from txnrisk.operators.skew import (
    find_hot_keys,
    with_group_aggregates,
    with_step_results,
)
from txnrisk.queries._shared import gold
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import materialize


@pytest.fixture(scope="module")
def skewed(strained):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('key', id % 50) END AS key"
    )
    return strained.range(3_000).selectExpr("id", key_expr)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_must_meet_share_and_count_thresholds(spark, skewed):
    assert find_hot_keys(skewed, "key").values == (None, "hot")
    assert find_hot_keys(
        skewed.groupBy("key").count(), "key", weight=F.col("count")
    ) == find_hot_keys(skewed, "key")
    assert find_hot_keys(spark.createDataFrame(skewed.toArrow()), "key").values == ()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_df = strained.sql(
        "VALUES ('hot', 1), ('key7', 2), (NULL, 3) AS lookup(key, value)"
    )
    salted_df = find_hot_keys(skewed, "key").join(skewed, lookup_df, "id", how)
    assert collect_by_key(salted_df, "id") == collect_by_key(
        skewed.join(lookup_df, "key", how), "id"
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(skewed):
    joined_df = find_hot_keys(skewed, "key").join(
        skewed, skewed.groupBy("key").count(), "id"
    )
    partitions = collect_by_key(
        joined_df.select("key", "count", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count(),
        "key",
    )
    assert (
        partitions["hot"]["count"] > 1
        and partitions[None]["count"] > 1
        and partitions["key7"]["count"] == 1
    )


def test_prefilter_keeps_matching_rows_and_skips_out_of_range_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    source_df = materialize(
        session.range(50_000, numPartitions=10).selectExpr("nullif(id, 0) AS id"),
        "stored",
    )
    filtered_df = prefilter_by_keys(
        source_df,
        session.sql("VALUES (7L), (44000L), (44000L), (NULL) AS keys(id)"),
        ["id"],
    )
    assert {row.id for row in filtered_df.collect()} == {7, 44_000, None}
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10_000


def test_prefilter_with_many_sparse_keys_keeps_all_matches(spark):
    for key_expr in (
        "id - 9000",
        "format_string('pay_%d', id)",
        "md5(string(id))",
        "timestamp_micros(id * 999999)",
    ):
        source_df = spark.range(20_000).selectExpr("id", f"{key_expr} AS key")
        filtered_df = prefilter_by_keys(
            source_df, source_df.filter("id % 7 = 0 AND id % 5000 < 900"), ["key"]
        )
        assert {
            row_id for row_id in range(0, 20_000, 7) if row_id % 5_000 < 900
        } <= set(collect_by_key(filtered_df, "id"))


def test_group_aggregates_match_window_and_distribute_hot_key(skewed):
    actual_df = with_group_aggregates(
        skewed, "key", "id", size=(F.sum, F.lit(1)), least=(F.min, "id")
    )
    window = "OVER (PARTITION BY key)"
    expected_df = skewed.dropna().selectExpr(
        "*", f"count(*) {window} AS size", f"min(id) {window} AS least"
    )
    assert collect_by_key(actual_df, "id") == collect_by_key(expected_df, "id")
    assert (
        actual_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 'hot'")
        .count()
        > 1
    )


def test_step_results_join_to_each_row_once_and_distribute_hot_key(skewed):
    def add_doubled_size(steps_df):
        return steps_df.withColumn("twice", 2 * F.col("size"))

    actual_df = with_step_results(
        skewed.dropna(), ["key"], "id", [F.count("*").alias("size")], add_doubled_size
    )
    expected_df = skewed.dropna().selectExpr(
        "*", "2 * count(*) OVER (PARTITION BY key) AS twice"
    )
    assert (
        collect_by_key(actual_df, "id") == collect_by_key(expected_df, "id")
        and actual_df.count() == expected_df.count()
    )
    assert (
        actual_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 'hot'")
        .count()
        > 1
    )


def test_running_sums_accumulate_across_blocks(skewed):
    actual = collect_records(
        running.running_sums(skewed, ["key"], F.desc("id"), ["id"]).orderBy(
            "key", F.desc("id")
        )
    )
    for _, group in itertools.groupby(actual, lambda row: row["key"]):
        rows = list(group)
        *prefix_sums, total = itertools.accumulate(
            (row["id"] for row in rows), initial=0
        )
        assert [(row["id_before"], row["id_total"]) for row in rows] == [
            (prefix_sum, total) for prefix_sum in prefix_sums
        ]


def test_tightly_clustered_values_are_partitioned_evenly(strained):
    clustered_df = strained.range(4_000).selectExpr("0.5 + id * 1e-15 AS score")
    blocks_df = running.one_task_per_block(
        running.assign_range_blocks(clustered_df, [], "score")
    )
    partition_sizes = [
        row["count"]
        for row in collect_records(blocks_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1_500


@pytest.mark.parametrize("counts", [[1], [1, 1, 1], [5, 1, 30, 2, 2], [1] * 20])
def test_exact_quantiles_match_nearest_rank(strained, counts):
    sorted_values = [value for value, count in enumerate(counts) for _ in range(count)]
    value_counts_df = strained.range(1).select(
        F.posexplode(F.lit(counts)).alias("value", "row_count")
    )
    actual = {
        row["k"]: row["value"]
        for row in collect_records(running.exact_quantiles(value_counts_df, [], 10))
    }
    assert actual == {
        k: sorted_values[-(-k * len(sorted_values) // 10) - 1] for k in range(1, 10)
    }


def test_feature_and_metric_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    strained, odd_dir, capsys
):
    scores_df = metrics.usable_scores(read_input(strained, odd_dir, "holdout_scores"))
    for df in (gold(strained, odd_dir), metrics.evaluate_scores(scores_df, ["run_id"])):
        assert not re.search(
            "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
            get_query_plan(df, capsys),
        )


def test_duplicates_and_excess_users_per_ip_are_dropped_before_shuffle(
    spark, odd_dir, capsys
):
    bronze_df = read_input(spark, odd_dir, "transactions_raw")
    assert "row_number(), 1, Partial" in get_query_plan(build_silver(bronze_df), capsys)
    assert "row_number(), 11, Partial" in get_query_plan(
        network.address_links(bronze_df), capsys
    )


def test_merchant_profile_prunes_unused_columns(spark, odd_dir, capsys):
    plan = get_query_plan(
        profiles.merchant_profile(
            build_silver(read_input(spark, odd_dir, "transactions_raw"))
        ),
        capsys,
    )
    assert "IsNotNull(transaction_id)" in plan
    assert not re.search("device_type|ip_address|currency", plan)
