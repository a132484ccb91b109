"""Exactly-once ingestion of deliveries and landing files into bronze."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.frames import ensure_min_parallelism
from txnrisk.operators.ingest import OK, ingest_transactions, parse_landing_lines
from txnrisk.sources.commits import AppendTable

log = logging.getLogger(__name__)


def append_delivery(
    bronze: AppendTable, delivery: DataFrame, source: str, delivery_id: str
) -> bool:
    """Append a delivery to bronze unless its id was already loaded. Return whether it was appended."""
    appended = bronze.append(ingest_transactions(delivery, source), delivery_id)
    log.info(
        "Delivery %s %s", delivery_id, "appended" if appended else "was loaded before"
    )
    return appended


class LandingLoader:
    """Routes lines from JSON landing files to a bronze table or a quarantine table."""

    def __init__(self, spark: SparkSession, root: str):
        line_id_schema = schema.select_fields(schema.LANDING_LINES, "line_id")
        self.bronze = AppendTable(
            spark, f"{root}/bronze_lines", schema.struct(line_id_schema, schema.BRONZE)
        )
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantined_lines",
            schema.struct(schema.LANDING_LINES, status=schema.STRING),
        )

    def load(self, lines: DataFrame, load_id: str) -> None:
        """Append valid lines to bronze with lineage columns, and quarantine the rest unchanged with their status.

        Idempotent: retrying a load writes only what an interrupted attempt did not commit.
        """
        is_valid = F.col("status") == OK
        parsed = parse_landing_lines(ensure_min_parallelism(lines, "line_id"))
        parsed = parsed.withColumn("line", F.when(~is_valid, F.col("line"))).persist()
        try:
            lineage = {
                "ingestion_ts": F.current_timestamp(),
                "ingestion_source": F.col("file_name"),
            }
            self.bronze.append(parsed.filter(is_valid).withColumns(lineage), load_id)
            self.quarantine.append(parsed.filter(~is_valid), load_id)
        finally:
            parsed.unpersist()

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its status and, for lines written to bronze, the twelve raw fields."""
        accepted = self.bronze.read().select(
            "line_id",
            F.col("ingestion_source").alias("file_name"),
            F.lit(OK).alias("status"),
            *schema.RAW.names,
        )
        return accepted.unionByName(
            self.quarantine.read().drop("line"), allowMissingColumns=True
        )
