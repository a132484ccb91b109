"""Strict JSON parsing that preserves member types and accepts only a single complete object.

By default Spark's parser stops after the first value, accepts single quotes and coerces between
strings and numbers. Each of these would let a malformed document pass validation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TYPE = "null"
TEXT_TYPE = "text"
OTHER_TYPE = "other"

_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Prepended to every JSON string, including keys, to distinguish "1" from 1 after both are parsed as strings.
_STRING_MARKER = "s"
_END_MARKER = "_end_of_document"
_PARSE_ERROR_FIELD = "_parse_error"


def with_json_members(
    df: DataFrame,
    json_col: str,
    members: Iterable[str],
    output_col: str,
    allow_nan: bool = False,
) -> DataFrame:
    """Add `output_col` as a struct of the given members, or null if `json_col` is not exactly one JSON object.

    Read the members with `json_type` and `number`. With `allow_nan`, an unquoted NaN is accepted as a non-numeric
    value. The input is parsed as the first element of an array whose second element is a sentinel holding the
    input's hash. The sentinel is found at that position only if the object is complete with no trailing content.
    """
    member_names = list(members)
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in member_names)
    json_text = (
        F.replace(json_col, F.lit("NaN"), F.lit("[]")) if allow_nan else F.col(json_col)
    )
    marked_json = F.regexp_replace(json_text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    sentinel = F.xxhash64(json_col).cast("string")
    parsed = F.from_json(
        F.concat(
            F.lit('{"items":['),
            marked_json,
            F.lit(f',{{"{_END_MARKER}":"'),
            sentinel,
            F.lit('"}]}'),
        ),
        f"items array<struct<{fields_ddl}, {_END_MARKER}: string>>, {_PARSE_ERROR_FIELD} string",
        {
            "allowSingleQuotes": False,
            "allowNonNumericNumbers": False,
            "columnNameOfCorruptRecord": _PARSE_ERROR_FIELD,
        },
    )
    items = F.col(f"{output_col}.items")
    is_valid = (
        F.isnull(f"{output_col}.{_PARSE_ERROR_FIELD}")
        & F.get(items, 0).isNotNull()
        & (F.get(items, 1)[_END_MARKER] == sentinel)
    )
    members_struct = F.struct(
        *(F.get(items, 0)[_STRING_MARKER + name].alias(name) for name in member_names)
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, members_struct)
    )


def json_type(member_path: str) -> Column:
    """Return the type of the member at a column path: `NULL_TYPE` (null or missing), `TEXT_TYPE` or `OTHER_TYPE`."""
    value = F.col(member_path)
    return (
        F.when(value.isNull(), NULL_TYPE)
        .when(value.startswith(_STRING_MARKER), TEXT_TYPE)
        .otherwise(OTHER_TYPE)
    )


def number(member_path: str, data_type: str = "double") -> Column:
    """Cast the member at a column path to the SQL type `data_type`; null unless it is a JSON number that fits."""
    return F.col(member_path).try_cast(data_type)
