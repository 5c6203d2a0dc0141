"""Column expressions. All use only Spark built-in functions, so they support code generation."""

from riskmill.functions.accounts import account_type
from riskmill.functions.casting import safe_cast
from riskmill.functions.elapsed import (
    HOURS_PER_DAY,
    day_number,
    hour_of_day,
    relative_time,
    window_starts,
)
from riskmill.functions.hashing import row_hash
from riskmill.functions.money import (
    from_cents,
    money_parts,
    money_sum,
    sum_of_parts,
    to_cents,
)
from riskmill.functions.numbers import indicator, ratio, rounded_ratio, total_where

__all__ = [
    "HOURS_PER_DAY",
    "account_type",
    "day_number",
    "from_cents",
    "hour_of_day",
    "indicator",
    "money_parts",
    "money_sum",
    "ratio",
    "relative_time",
    "rounded_ratio",
    "row_hash",
    "safe_cast",
    "sum_of_parts",
    "to_cents",
    "total_where",
    "window_starts",
]
