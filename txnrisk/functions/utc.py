"""UTC date and time helpers, computed from epoch seconds to be independent of the session time zone.

Each function takes a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
WEEK = 604_800

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(string_col: str) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` as UTC, returning null for other formats and invalid dates."""
    return F.when(
        F.rlike(string_col, F.lit(_TIMESTAMP_PATTERN)),
        F.expr(f"try_cast(concat(`{string_col}`, 'Z') AS timestamp)"),
    )


def date(timestamp_col: str) -> Column:
    """Return the calendar date."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / {DAY})))"
    )


def week_number(timestamp_col: str) -> Column:
    """Return the number of whole weeks since the epoch."""
    return F.expr(f"int(floor(unix_seconds(`{timestamp_col}`) / {WEEK}))")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date(timestamp_col), "month")


def hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds(`{timestamp_col}`) / {HOUR}) * {HOUR})"
    )


def hour(timestamp_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds(`{timestamp_col}`), {DAY}) div {HOUR})")


def weekday(timestamp_col: str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date(timestamp_col))


def format_date(timestamp_col: str) -> Column:
    """Format the date as `yyyyMMdd`."""
    return F.replace(date(timestamp_col).cast("string"), F.lit("-"))


def format_timestamp(timestamp_col: str) -> Column:
    """Format the timestamp as `yyyyMMddHHmmss`."""
    second_of_hour = F.pmod(F.unix_seconds(timestamp_col), HOUR)
    return F.format_string(
        "%s%02d%02d%02d",
        format_date(timestamp_col),
        hour(timestamp_col),
        F.floor(second_of_hour / 60),
        second_of_hour % 60,
    )
