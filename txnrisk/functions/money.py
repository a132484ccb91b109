"""Order-independent aggregations of the `amount` column.

Each amount is split into integer cents and a sub-cent remainder, which is zero for ordinary amounts.
Integer arithmetic is exact, so subtracting running totals or retracting a payment from a
stored total introduces no floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS = "bigint(rint(amount * 100))"
_SUB_CENTS = "amount - rint(amount * 100) / 100"


def cents() -> Column:
    """Return the amount in cents, rounded to the nearest integer."""
    return F.expr(_CENTS)


def sub_cents() -> Column:
    """Return the remainder after rounding to `cents`, in currency units."""
    return F.expr(_SUB_CENTS)


def combine_cent_sums(cent_sum: Column, sub_cent_sum: Column) -> Column:
    """Combine the cent and sub-cent sums into an amount in currency units."""
    return cent_sum / 100 + sub_cent_sum


def mean(cent_sum: str, sub_cent_sum: str, count: str) -> Column:
    """Compute the mean amount, or null if the count is 0. Arguments are column names or SQL expressions."""
    return F.expr(
        f"try_divide({cent_sum}, {count} * 100) + try_divide({sub_cent_sum}, {count})"
    )


def sum_amount_where(condition: str = "true") -> Column:
    """Sum the amounts of the rows matching a SQL condition, returning 0 if none match."""
    return combine_cent_sums(
        *(
            F.expr(f"coalesce(sum({part}) FILTER (WHERE {condition}), 0)")
            for part in (_CENTS, _SUB_CENTS)
        )
    )


def avg_amount() -> Column:
    """Return an aggregate expression for the mean of the non-null amounts."""
    return mean(f"sum({_CENTS})", f"sum({_SUB_CENTS})", "count(amount)")
