"""Helpers for referencing, naming and adding columns on DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})
