"""Safe casts from untrusted strings to numeric types."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName, as_column

# ASCII numbers with optional surrounding spaces. Possessive quantifiers keep matching linear on long invalid input.
_CAST_PATTERNS = {
    "long": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def safe_cast(text: ColumnOrName, to: str = "long") -> Column:
    """Cast a string to ``long`` or ``double``, returning null instead of raising on invalid input.

    This is stricter than ``try_cast``, which accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal
    floats. None of these is a valid monetary amount, and a single one could corrupt downstream sums.
    """
    if to not in _CAST_PATTERNS:
        raise ValueError(f"can convert to {' or '.join(_CAST_PATTERNS)}, not to {to!r}")
    text = as_column(text)
    number = text.try_cast(to)
    is_valid = text.rlike(_CAST_PATTERNS[to])
    if to == "double":
        is_valid &= F.abs(number) < math.inf
    return F.when(is_valid, number)
