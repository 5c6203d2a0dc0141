"""Decoding of percent-encoded path components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName


def percent_decode(text: ColumnOrName) -> Column:
    """Decode a percent-encoded string. Plus signs are preserved, and malformed input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
