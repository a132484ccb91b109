"""Batch scoring with a fitted classifier matches MLlib's row-by-row probabilities."""

import pytest
from pyspark.ml.functions import array_to_vector

from tests.support import collect_by_key, values
from txnrisk.learning.classifier import Settings, score_transactions, train_classifier
from txnrisk.operators.feature_checks import feature_array

FEATURE_NAMES = ("a", "b")


def payments(spark, steps):
    return spark.range(0, 2_001, 1, 2).selectExpr(
        "string(id) AS transaction_id",
        f"nullif(pmod(hash(id), 20 * {steps}) / {steps} - 10, 3) AS a",
        "if(id % 50 = 0, double('infinity'), pmod(hash(id, 1), 7) * 1e-9) AS b",
        "int(pmod(hash(id, 2), 100) < 20 + a + least(b * 5e9, 70)) AS is_fraud",
    )


@pytest.mark.parametrize("depth", [0, 4])
def test_batch_scoring_runs_once_and_matches_mllib_including_at_split_thresholds(
    spark, depth
):
    classifier = train_classifier(
        payments(spark, steps=1), Settings(n_trees=3, max_depth=depth), FEATURE_NAMES
    )
    test_df = payments(spark, steps=2)
    mllib_df = classifier.model.transform(
        test_df.withColumn("features", array_to_vector(feature_array(FEATURE_NAMES)))
    )
    expected = {row.transaction_id: row.probability[1] for row in mllib_df.collect()}
    scored_df = score_transactions(classifier, test_df)
    assert values(collect_by_key(scored_df), "probability") == pytest.approx(
        expected, abs=1e-14
    )
    assert (
        scored_df._jdf.queryExecution().sparkPlan().toString().count("log_odds(") == 1
    )
    assert score_transactions(classifier, test_df.filter("a > 99")).collect() == []
