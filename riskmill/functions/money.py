"""Deterministic monetary sums that do not depend on row order.

Summing doubles such as 0.1 gives slightly different totals from run to run, which is enough to
reorder a top-k report. Integers add exactly, so amounts are summed in cents. A single double represents those
exactly up to about 9e13 currency units, which is enough for hourly or per-case totals. ``money_sum``
and ``money_parts`` sum the high and low digits separately, which is exact up to about 9e19. Unlike a decimal,
neither overflows beyond that or truncates amounts with fractional cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName, as_column

# Comparison tolerance: differences under half a cent are floating-point error.
HALF_CENT = 0.005

_LOW_CENTS_MODULUS = 2**20


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, as a double that is an exact integer unless the amount has fractional cents."""
    amount = as_column(amount)
    scaled = amount * 100
    rounded_cents = F.rint(scaled)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(scaled)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(cents) / 100


def money_sum(amount: str) -> Column:
    """Aggregate function: sum a column's non-null amounts, returning null if there are none."""
    return F.expr(money_sum_sql(amount))


def money_sum_sql(amount: str) -> str:
    """Return ``money_sum`` as a SQL expression string, for use in view definitions."""
    return _sum_parts_sql(**_money_parts_sql(amount))


def money_parts(amount: str) -> Column:
    """Aggregate function: return a struct of partial sums for ``sum_of_parts``, not yet rounded to one double."""
    return F.struct(
        *[
            F.sum(F.expr(part)).alias(name)
            for name, part in _money_parts_sql(amount).items()
        ]
    )


def merge_money_parts(parts: str) -> Column:
    """Aggregate function: merge ``money_parts`` subtotals into one struct with the same schema."""
    return F.struct(
        *[F.sum(f"{parts}.{name}").alias(name) for name in ("high", "low", "fraction")]
    )


def sum_of_parts(parts: str) -> Column:
    """Aggregate function: sum ``money_parts`` subtotals. The result equals ``money_sum`` over the underlying rows."""
    return F.expr(_sum_parts_sql(f"{parts}.high", f"{parts}.low", f"{parts}.fraction"))


def _money_parts_sql(amount: str) -> dict[str, str]:
    rounded_cents = f"rint({amount} * 100)"
    high = f"rint({rounded_cents} / {_LOW_CENTS_MODULUS}) * {_LOW_CENTS_MODULUS}"
    return {
        "high": high,
        "low": f"bigint(nanvl({rounded_cents} - {high}, 0))",
        "fraction": f"if({rounded_cents} / 100 = {amount}, 0, nanvl({amount} * 100 - {rounded_cents}, 0))",
    }


def _sum_parts_sql(high: str, low: str, fraction: str) -> str:
    return f"(sum({high}) + sum({low}) + sum({fraction})) / 100"
