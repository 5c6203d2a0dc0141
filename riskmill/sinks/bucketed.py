"""A hash-bucketed table that supports key lookups without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.operators.skew import get_shuffle_partitions
from riskmill.sinks.table import Table

# Maximum key count and total size in bytes for pushing a lookup down to the scan as an IN filter.
FILTER_KEYS, _FILTER_BYTES = 1_000, 2**20
# Larger key sets are broadcast only if their estimated in-memory size is within this threshold.
BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 64

_BUCKET = "key_bucket"


class BucketedTable:
    """A table partitioned by hash bucket of a string key and sorted by that key, pinned to the version it opened."""

    def __init__(self, spark: SparkSession, path: str):
        table = Table(spark, path)
        version = table.published()
        self.key = version.notes["key"]
        self.buckets = version.notes["buckets"]
        self._rows = table.read(version)

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, key: str, buckets: int | None = None
    ) -> "BucketedTable":
        """Create or replace the table, splitting skewed buckets. Defaults to one bucket per shuffle partition."""
        buckets = buckets or get_shuffle_partitions(rows)
        bucketed_df = rows.withColumn(_BUCKET, _bucket_id(key, buckets)).hint(
            "rebalance", _BUCKET
        )
        table = Table(rows.sparkSession, path, partition_by=[_BUCKET])
        table.replace(
            bucketed_df.sortWithinPartitions(_BUCKET, key),
            {"key": key, "buckets": buckets},
        )
        return cls(rows.sparkSession, path)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._rows.drop(_BUCKET)

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the key column of ``lookup_df``, scanning only the matching buckets."""
        keys_df = lookup_df.select(self.key).dropna().distinct()
        size_bytes = F.sum(F.octet_length(self.key) + _BYTES_PER_ENTRY)
        key_count, size_bytes, buckets = keys_df.agg(
            F.count("*"), size_bytes, F.collect_set(_bucket_id(self.key, self.buckets))
        ).first()
        pruned_df = self._rows.filter(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)
        if key_count <= FILTER_KEYS and (size_bytes or 0) <= _FILTER_BYTES:
            return pruned_df.filter(
                F.col(self.key).isin([value for (value,) in keys_df.collect()])
            )
        keys_df = F.broadcast(keys_df) if size_bytes <= BROADCAST_BYTES else keys_df
        return pruned_df.join(keys_df, self.key, "left_semi").select(pruned_df.columns)


def _bucket_id(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))
