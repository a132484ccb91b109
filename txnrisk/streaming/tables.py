"""Streaming jobs that incrementally maintain bronze, silver, velocity and merchant profiles to match a full rebuild.

None uses a watermark: rows are processed however late they arrive, and a newer version of a payment retracts
the previous version's contribution.
"""

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema
from txnrisk.operators.profiles import merchant_features
from txnrisk.plans.incremental import (
    LEDGER_SCHEMA,
    MERCHANT_LEDGER_SCHEMA,
    SilverTable,
    update_merchant_totals,
    update_velocity,
)
from txnrisk.plans.landing import LandingLoader
from txnrisk.sources.commits import MergeTable
from txnrisk.streaming.job import StreamJob


class BronzeStream(StreamJob):
    """Ingests lines from landing files into bronze and quarantines malformed records."""

    source_columns = schema.LANDING_LINES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.loader = LandingLoader(spark, root)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.loader.load(batch_df, label)

    def result(self) -> DataFrame:
        return self.loader.bronze.read()


class SilverStream(StreamJob):
    """Merges bronze rows into silver, handling duplicates, corrections and voids in any order."""

    source_columns = schema.BRONZE

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.silver = SilverTable(spark, f"{root}/silver")

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.silver.merge(batch_df, label)

    def result(self) -> DataFrame:
        return self.silver.read()


class VelocityStream(StreamJob):
    """Maintains per-transaction velocity features, recomputing rows affected by late or corrected payments."""

    source_columns = schema.BRONZE

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        velocity_schema = schema.struct(
            schema.select_fields(
                schema.SILVER, "transaction_id", "user_id", "timestamp"
            ),
            schema.VELOCITY,
        )
        self.ledger = SilverTable(spark, f"{root}/ledger", LEDGER_SCHEMA)
        self.velocity = MergeTable(
            spark, f"{root}/velocity", velocity_schema, ["transaction_id"]
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.ledger.merge(batch_df, label)
        update_velocity(self.velocity, self.ledger, label)

    def result(self) -> DataFrame:
        return self.velocity.read()


class MerchantProfileStream(StreamJob):
    """Updates each merchant's volume, mean amount and fraud rate as fraud reports and corrections arrive."""

    source_columns = schema.BRONZE

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = SilverTable(spark, f"{root}/ledger", LEDGER_SCHEMA)
        self.totals = MergeTable(
            spark, f"{root}/merchant_totals", MERCHANT_LEDGER_SCHEMA, ["merchant_id"]
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.ledger.merge(batch_df, label)
        update_merchant_totals(self.totals, self.ledger, label)

    def result(self) -> DataFrame:
        return merchant_features(self.totals.read("merchant_id IS NOT NULL"))
