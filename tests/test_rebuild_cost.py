"""Tests that a rebuild shuffles only narrow rows and reuses shuffle output across write attempts."""

import re

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_bronze_row,
    collect_records,
    create_silver_df,
)
from txnrisk.operators.features import build_gold
from txnrisk.operators.profiles import user_profile
from txnrisk.operators.skew import MAX_LOOKUP_BYTES_SETTING, HotKeys
from txnrisk.sources.scratch import materialize, materialize_shuffles

HISTORY = [
    make_bronze_row(
        f"p{i}", 60 * i, user_id=f"u{i % 3}", merchant_id=merchant, amount=1.0 + i
    )
    for i, merchant in enumerate(["kiosk", "bakery", None, "kiosk"] * 3)
]


def get_shuffle_keys(df, capsys):
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)


def test_gold_shuffles_by_merchant_only_when_profiles_exceed_broadcast_limit(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    silver_df = materialize(create_silver_df(session, HISTORY), "silver")
    broadcast_df = build_gold(silver_df, timestamp_at(0))
    session.conf.set(MAX_LOOKUP_BYTES_SETTING, "100")
    shuffled_df = build_gold(silver_df, timestamp_at(0))
    assert "merchant_id" not in get_shuffle_keys(broadcast_df, capsys)
    assert "merchant_id" in get_shuffle_keys(shuffled_df, capsys)
    assert_same_rows(collect_records(broadcast_df), collect_records(shuffled_df))


def test_user_profile_shuffles_once_without_hot_keys(spark, capsys):
    silver_df = materialize(create_silver_df(spark, HISTORY), "silver")
    assert get_shuffle_keys(
        user_profile(silver_df, users=HotKeys("user_id")), capsys
    ) == ["user_id"]
    assert_same_rows(
        collect_records(user_profile(silver_df, users=HotKeys("user_id", ("u1",)))),
        collect_records(user_profile(silver_df)),
    )


def test_second_write_reuses_shuffle_output(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    parity_udf = F.udf(lambda n: udf_calls.add(1) or n % 2, "long")
    counts_df = materialize_shuffles(
        spark.range(0, 10, 1, 1).groupBy(parity_udf("id").alias("parity")).count()
    )
    for attempt in ("first", "second"):
        counts_df.write.parquet(f"{tmp_path}/{attempt}")
        assert dict(spark.read.parquet(f"{tmp_path}/{attempt}").collect()) == {
            0: 5,
            1: 5,
        }
    assert udf_calls.value == 10
