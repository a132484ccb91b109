"""Numeric helpers that safely handle empty, constant and non-finite input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def zero_if_missing(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces null and NaN with 0."""
    return f"nanvl(coalesce(double(`{name}`), 0D), 0D)"


def round_for_comparison(name: str, digits: int) -> Column:
    """Scale a column by `10**digits` and round to a whole number. Ties match `round`, which is much slower."""
    return F.expr(f"signum(`{name}`) * floor(abs(`{name}`) * 1e{digits} + 0.5D)")


def snap_to_zero(value: Column) -> Column:
    """Replace magnitudes below `EPSILON` with exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def stable_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation: null for a single value and exactly 0 for multiple equal values.

    Merging partial aggregates can produce a standard deviation near 1e-15 for constant input, and a z-score
    would then divide one rounding error by another.
    """
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")
