"""Ingest raw batches and landing-file lines into the bronze layer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from txnrisk import schema
from txnrisk.functions import strict_json, utc

OK = "ok"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_LINEAGE_TIMESTAMP_COLUMNS = {
    "bronze": "ingestion_ts",
    "silver": "silver_ts",
    "gold": "gold_ts",
}


def parse_event_time(rows: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace a `yyyy-MM-dd HH:mm:ss` string column with a UTC timestamp; unparseable values become null."""
    return rows.withColumn(column, utc.parse_timestamp(column))


def add_lineage_columns(
    rows: DataFrame,
    layer: str,
    source: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add the layer's load timestamp, defaulting to the current time. Only bronze includes the source name."""
    timestamped = rows.withColumn(
        _LINEAGE_TIMESTAMP_COLUMNS[layer],
        F.current_timestamp() if as_of is None else F.lit(as_of),
    )
    if layer == "bronze":
        return timestamped.withColumn("ingestion_source", F.lit(source).cast("string"))
    return timestamped.drop("ingestion_source")


def ingest_transactions(
    raw_batch: DataFrame, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Cast a batch to the raw schema and add lineage columns, without filtering or deduplicating."""
    typed_rows = raw_batch.selectExpr(
        *(
            f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema.RAW
        )
    )
    return add_lineage_columns(parse_event_time(typed_rows), "bronze", source, as_of)


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` as one JSON payment, adding a `status` and the twelve raw fields.

    The status is `malformed` unless the line is one complete JSON object, and `wrong_type` if a field's
    JSON type does not match the raw schema. All raw fields are null in both cases. Missing fields and
    unparseable timestamps also become null, but the status stays `ok`; the cleaning stage handles them.
    """
    has_type_mismatch = F.greatest(*(_has_type_mismatch(field) for field in schema.RAW))
    status = (
        F.when(F.isnull("_members"), MALFORMED)
        .when(has_type_mismatch, WRONG_TYPE)
        .otherwise(OK)
    )
    # The strict parse determines the status. Reparsing the line for its values is cheaper than casting variants.
    return (
        strict_json.with_json_members(lines, "line", schema.RAW.names, "_members")
        .withColumn(
            "_values",
            F.from_json("line", schema.RAW, {"allowNonNumericNumbers": False}),
        )
        .withColumn("status", status)
        .withColumn("_values", F.when(F.col("status") == OK, F.col("_values")))
        .select(*lines.columns, "status", "_values.*")
        .transform(parse_event_time)
    )


def _has_type_mismatch(field: StructField) -> Column:
    """Detect a JSON type mismatch. Spark coerces any value to a string, but nulls invalid or out-of-range numbers."""
    actual_type = strict_json.json_type(f"_members.{field.name}")
    if field.dataType == schema.STRING:
        return ~actual_type.isin(strict_json.NULL_TYPE, strict_json.TEXT_TYPE)
    return F.isnull(f"_values.{field.name}") & (actual_type != strict_json.NULL_TYPE)
