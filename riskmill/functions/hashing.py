"""Row-level hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so on its own it cannot distinguish which of two adjacent columns is
    null. A null flag for each column is therefore hashed as well.
    """
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(column) for column in columns])
