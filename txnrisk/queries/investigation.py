"""Queries for fraud analysts: outliers, account rings, distinct counterparties and risk propagation."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import anomalies, network, sketches
from txnrisk.queries._shared import silver, materialize_silver
from txnrisk.schema import LABEL


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments more than three standard deviations from the user's baseline amount."""
    return anomalies.amount_outliers(
        materialize_silver(
            spark, data_dir, "transaction_id", "user_id", "amount", LABEL
        )
    )


def robust_user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's spending baseline by iteratively removing outliers."""
    return anomalies.robust_user_baseline(
        materialize_silver(spark, data_dir, "user_id", "amount")
    )


def shared_ip_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of accounts linked by shared IP addresses, with their payment and fraud counts."""
    return network.shared_ip_rings(
        materialize_silver(spark, data_dir, "user_id", "ip_address", LABEL)
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and merchant risk by propagating fraud rates over the payment graph."""
    return network.risk_propagation(silver(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct merchants per user and distinct users per merchant."""
    return sketches.approx_distinct_counterparties(silver(spark, data_dir))


def approx_weekly_merchant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users over the trailing seven days, per merchant and day."""
    return sketches.approx_weekly_merchant_users(silver(spark, data_dir))
