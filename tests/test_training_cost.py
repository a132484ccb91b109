"""Tests that the training job does not recompute predictions."""

from pyspark.sql import functions as F

from txnrisk.learning.classifier import Settings, score_transactions
from txnrisk.plans import training
from txnrisk.schema import FEATURES


def test_each_test_row_is_scored_once_for_metrics_and_report(
    spark, tmp_path, monkeypatch
):
    scored_count = spark.sparkContext.accumulator(0)
    export_path = str(tmp_path / "export")
    counting_udf = F.udf(
        lambda probability: scored_count.add(1) or probability, "double"
    )

    def score_and_count(classifier, df):
        return score_transactions(classifier, df).withColumn(
            "probability", counting_udf("probability")
        )

    feature_exprs = (
        f"double(id % {index + 2}) AS {name}" for index, name in enumerate(FEATURES)
    )
    input_df = spark.range(0, 500, 1, 2).selectExpr(
        "string(id) AS transaction_id", *feature_exprs, "int(id % 7 = 0) is_fraud"
    )
    input_df.write.parquet(export_path)
    monkeypatch.setattr(training, "score_transactions", score_and_count)
    report_df = training.train_and_evaluate(
        spark, export_path, str(tmp_path / "runs"), training.Run(), Settings(n_trees=1)
    )
    assert scored_count.value == report_df.first().test_rows == 100
