"""Queries that inspect stored models and use them to score transactions and endpoint requests."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.learning import inspection, scoring
from txnrisk.learning.forest import StoredModels
from txnrisk.operators import episodes, feature_checks
from txnrisk.plans.publishing import publish_scores
from txnrisk.queries._shared import gold, materialize_gold
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import materialize, create_scratch_dir


def _load_models(
    spark: SparkSession, data_dir: str, newest_only: bool = False
) -> StoredModels:
    return StoredModels(read_input(spark, data_dir, "model_trees"), newest_only)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "endpoint_requests").drop("received_at").distinct()
    )


def batch_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the latest model and return the published scores."""
    trees_df = read_input(spark, data_dir, "model_trees")
    return publish_scores(
        gold(spark, data_dir), trees_df, create_scratch_dir(spark, "scores")
    )


def score_endpoint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per endpoint request, with the requested model's score or a rejection reason."""
    return scoring.score_requests(
        _read_requests(spark, data_dir), _load_models(spark, data_dir)
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk transactions per day for manual review."""
    return scoring.build_daily_review_queue(
        gold(spark, data_dir), _load_models(spark, data_dir, newest_only=True)
    )


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increased each flagged transaction's score the most."""
    return inspection.compute_reason_codes(
        gold(spark, data_dir), _load_models(spark, data_dir, newest_only=True)
    )


def stored_model_auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model on current data at 50-tree intervals, to help choose how many trees to serve."""
    return inspection.evaluate_by_tree_count(
        gold(spark, data_dir), _load_models(spark, data_dir)
    )


def stored_model_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly metrics for the latest model, to detect when it degrades and needs retraining."""
    return inspection.evaluate_by_week(
        gold(spark, data_dir), _load_models(spark, data_dir, newest_only=True)
    )


def fraud_episode_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud episodes per account, with the latest model's first detection and the loss up to that point."""
    fraud_df = gold(spark, data_dir).filter("is_fraud = 1")
    model = _load_models(spark, data_dir, newest_only=True)
    scored_df = scoring.score_with_latest_model(
        fraud_df, model, "transaction_id", "user_id", "timestamp", "amount"
    )
    return episodes.fraud_episodes(materialize(scored_df, "frauds"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the latest model's ROC AUC when each feature is permuted in turn."""
    return inspection.compute_permutation_importance(
        materialize_gold(spark, data_dir),
        _load_models(spark, data_dir, newest_only=True),
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between the gold features and the request payloads."""
    serving_df = scoring.parse_payloads(_read_requests(spark, data_dir))
    return feature_checks.serving_feature_skew(gold(spark, data_dir), serving_df)
