"""Derive account attributes from the account name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName, as_column

# Maps each account name prefix to its account type.
ACCOUNT_KINDS = {"C": "customer", "M": "merchant"}


def account_type(account: ColumnOrName) -> Column:
    """Return the account type from the case-sensitive name prefix, or ``unknown`` for a null name or any other prefix."""
    name = as_column(account)
    type_cases = [
        F.when(name.startswith(prefix), type_name)
        for prefix, type_name in ACCOUNT_KINDS.items()
    ]
    return F.coalesce(*type_cases, F.lit("unknown"))
