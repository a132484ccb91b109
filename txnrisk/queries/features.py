"""Queries that compute and validate profiles, velocity and other model features."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.learning import inspection
from txnrisk.operators import (
    arrivals,
    feature_checks,
    point_in_time,
    profiles,
    sketches,
    velocity,
)
from txnrisk.operators.features import encode_category
from txnrisk.plans import publishing
from txnrisk.queries._shared import (
    FEED_TABLE,
    HISTORY_TABLE,
    gold,
    silver,
    materialize_silver,
)
from txnrisk.schema import LABEL
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import materialize, create_scratch_dir

_PAYMENT_COLUMNS = ("transaction_id", "user_id", "timestamp")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full transaction history into one row per user."""
    return profiles.user_profile(silver(spark, data_dir))


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's volume, mean amount and fraud rate."""
    return profiles.merchant_profile(silver(spark, data_dir))


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's payment count and sum over the trailing hour, day and week for each transaction."""
    return velocity.with_velocity(
        materialize_silver(spark, data_dir, *_PAYMENT_COLUMNS, "amount")
    ).drop("amount")


def user_distinct_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct merchants, countries and IP addresses over the trailing 24 hours for each transaction."""
    return velocity.distinct_velocity(
        materialize_silver(
            spark, data_dir, *_PAYMENT_COLUMNS, *velocity.DISTINCT_COLUMNS.values()
        )
    )


def latest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lookup table of each user's current velocity and latest payment."""
    silver_df = materialize_silver(spark, data_dir, *_PAYMENT_COLUMNS, "amount")
    return publishing.publish_user_lookup(
        silver_df, create_scratch_dir(spark, "user-lookup")
    )


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's user profile and amount anomaly features from earlier transactions only."""
    columns = (
        *_PAYMENT_COLUMNS,
        "merchant_id",
        "amount",
        "is_foreign",
        "is_night",
        LABEL,
    )
    return point_in_time.prior_user_features(
        materialize_silver(spark, data_dir, *columns)
    )


def point_in_time_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's merchant profile from earlier transactions only."""
    columns = ("transaction_id", "merchant_id", "timestamp", "amount", LABEL)
    return point_in_time.prior_merchant_features(
        materialize_silver(spark, data_dir, *columns)
    )


def merchant_profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the merchant profiles as of each past ingestion date, excluding later corrections."""
    bronze = read_input(spark, data_dir, HISTORY_TABLE)
    return publishing.backfill_merchant_profiles(
        bronze, create_scratch_dir(spark, "merchant-snapshots")
    )


def feed_features_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25 features for the delivery's new transactions, using profiles built from history only."""
    history = arrivals.History.of(materialize_silver(spark, data_dir))
    new_payments = arrivals.filter_new_payments(
        read_input(spark, data_dir, FEED_TABLE), history.payments
    )
    return arrivals.arrival_features(materialize(new_payments, "arrivals"), history)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main features between fraudulent and legitimate transactions."""
    return feature_checks.feature_summary(gold(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls, range, mean and standard deviation of each feature by label."""
    return feature_checks.feature_profile(gold(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each transaction-level feature, using the first month as the baseline."""
    return feature_checks.feature_drift(
        velocity.velocity_counts(encode_category(materialize_silver(spark, data_dir)))
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label, to find redundant features."""
    return feature_checks.feature_correlation(gold(spark, data_dir))


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC, to detect target leakage and uninformative features."""
    return inspection.screen_features_by_auc(gold(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles by label, to review thresholds such as the high-value limit."""
    return sketches.approx_feature_quantiles(gold(spark, data_dir))
