"""Tests for permuting labels without a Spark shuffle."""

import pytest

from txnrisk.learning import sampling


def payments(spark, id_expr="string(id)", fraud_count=31):
    return spark.range(300).selectExpr(
        f"{id_expr} AS transaction_id", f"int(id < {fraud_count}) AS is_fraud"
    )


def test_shuffle_labels_plan_has_no_exchange(spark):
    assert (
        "Exchange"
        not in sampling.shuffle_labels(payments(spark))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("transaction_id", "frauds"),
    [
        ("string(id)", 31),
        ("string(id)", 0),
        ("string(id)", 300),
        ("string(id div 2)", 31),
        ("string(null)", 31),
    ],
)
def test_assigns_fraud_labels_to_first_rows_in_random_order(
    spark, transaction_id, frauds
):
    payments_df = payments(spark, transaction_id, frauds)
    ranked_df = sampling.with_random_position(payments_df, "labels", sampling.SEED)
    expected_df = ranked_df.selectExpr(
        "transaction_id", f"int(position <= {frauds}) AS is_fraud"
    )
    assert sorted(sampling.shuffle_labels(payments_df).collect()) == sorted(
        expected_df.collect()
    )
