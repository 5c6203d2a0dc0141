"""Indicators, conditional sums and ratios with consistent handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName, as_column


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("long")


def total_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over the rows matching the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0."""
    return F.try_divide(dividend, divisor)


def rounded_ratio(dividend: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Divide an integer by a positive count, rounding half away from zero.

    Rounding uses integer arithmetic, because the nearest double to a quotient that is exactly at a
    rounding midpoint may fall on either side of it.
    """
    dividend = as_column(dividend)
    count = as_column(count)
    scale = 10**places
    rounding_offset = F.when(dividend < 0, -count).otherwise(count)
    return (
        F.call_function("div", dividend * (2 * scale) + rounding_offset, count * 2)
        / scale
    )
