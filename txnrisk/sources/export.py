"""Export features to Parquet and load them for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from txnrisk.functions.frames import any_of
from txnrisk.schema import FEATURES, LABEL, select_fields

EXPORT_FILES = 4

_DATA_FILE_GLOB = "*.parquet"
_MISSING_COLUMN_SENTINEL = -(2**31) + 1


def export_parquet(df: DataFrame, path: str, files: int | None = EXPORT_FILES) -> None:
    """Overwrite a directory with at most `files` Parquet files.

    One task writes each file, so pass a materialized DataFrame rather than one with pending transformations.
    For a large table, increase `files` or pass None to keep the existing partitioning.
    """
    (df if files is None else df.coalesce(files)).write.mode("overwrite").parquet(path)


def load_training_set(
    spark: SparkSession, path: str, required: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Read all `*.parquet` files in a directory, merging schemas by column name. Other files are ignored.

    Raises ValueError if any file is missing one of the `required` numeric columns. By default, Spark would
    infer the schema from one file and fill columns missing from the others with nulls.
    """
    df = spark.read.parquet(path, pathGlobFilter=_DATA_FILE_GLOB, mergeSchema=True)
    if missing_columns := sorted(set(required) - set(df.columns)):
        raise ValueError(
            f"The files in {path} lack the columns {', '.join(missing_columns)}"
        )
    if required and (
        invalid_file := _find_file_missing_columns(
            spark, path, select_fields(df.schema, *required)
        )
    ):
        raise ValueError(
            f"The file {invalid_file.file_path} lacks the columns {', '.join(invalid_file.missing)}"
        )
    return df


def _find_file_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> Row | None:
    """Find a non-empty file that is missing columns and return its path and their names, or None.

    The reader fills missing columns with the sentinel default set here. No real value is that low, so
    executors can use Parquet footer statistics to skip files that have every column.
    """
    fields_with_defaults = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": str(_MISSING_COLUMN_SENTINEL)},
        )
        for f in schema
    ]
    missing_conditions = {
        name: F.col(name) == _MISSING_COLUMN_SENTINEL for name in schema.names
    }
    missing_columns = F.array_compact(
        F.array(
            *(
                F.when(is_missing, name)
                for name, is_missing in missing_conditions.items()
            )
        )
    )
    df = spark.read.schema(StructType(fields_with_defaults)).parquet(
        path, pathGlobFilter=_DATA_FILE_GLOB
    )
    return (
        df.filter(any_of(list(missing_conditions.values())))
        .select("_metadata.file_path", missing_columns.alias("missing"))
        .first()
    )
