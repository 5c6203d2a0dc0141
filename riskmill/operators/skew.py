"""Hot key detection and salting to mitigate data skew.

Most accounts appear once, while one may hold a third of all transactions. Aggregations handle this
with a map-side combine. Joins and windows do not, so hot keys are processed separately while all
other keys keep the cheapest plan. Which keys are treated as hot affects performance, never results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Minimum row count for a key to be worth salting.
BUSY_ROWS = 10_000
# Expected number of sampled rows for a key with exactly BUSY_ROWS rows.
_SIGHTINGS = 20
# Keep salt buckets smaller than an average partition, because several may hash to the same one.
_LANES_PER_TASK = 4
# Enough tasks to use every core, but far fewer than the input splits of a large table.
_SCAN_TASKS_PER_PARTITION = 2

LANE = "_lane"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that Spark will not resize.

    If it is unset in local mode, use one partition per core, because the default of 200 is far too high.
    """
    spark = rows.sparkSession
    if spark.conf.get(
        PARTITIONS_SETTING, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def limit_scan_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a large scan to a few tasks per shuffle partition, without a shuffle.

    Use this when each task's output adds overhead, such as a partial result for one task to merge or a small file.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        _SCAN_TASKS_PER_PARTITION * max(get_shuffle_partitions(rows), num_cores)
    )


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. ``lanes`` maps each key hash to its salt bucket count, most frequent key first.

    At most a few keys per shuffle partition are tracked, so an omitted key fills a fraction of an average partition.
    Bucket counts are proportional to each key's share of rows, so they total a small multiple of the partition count.
    """

    lanes: dict[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a small sample of the key columns."""
        return cls.find_each(rows, keys)[0]

    @classmethod
    def find_each(cls, rows: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
        """Detect hot keys for each set of key columns from a single sample."""
        min_sample_count = min(_SIGHTINGS, BUSY_ROWS)
        num_partitions = get_shuffle_partitions(rows)
        # Append a constant key: its count is always the largest and equals the sample size.
        hashes = F.posexplode(
            F.array(*[F.xxhash64(*keys) for keys in key_sets], F.lit(0))
        ).alias("key_set", "hash")
        sample = rows.select(*sorted(set().union(*key_sets))).sample(
            min_sample_count / BUSY_ROWS, seed=0
        )
        counts = (
            sample.select(hashes)
            .groupBy("key_set", "hash")
            .agg(F.count("*").alias("seen"))
        )
        frequent_keys = counts.filter(F.col("seen") >= min_sample_count).orderBy(
            F.desc("seen")
        )
        max_hot_keys = num_partitions * _LANES_PER_TASK
        top_keys = frequent_keys.limit(max_hot_keys * len(key_sets) + 1).collect()

        def allocate_salt_buckets(key_set_index: int) -> dict[int, int]:
            key_set_rows = [row for row in top_keys if row.key_set == key_set_index][
                :max_hot_keys
            ]
            shares = {row.hash: row.seen / top_keys[0].seen for row in key_set_rows}
            return {
                key_hash: min(
                    num_partitions, math.ceil(share * num_partitions * _LANES_PER_TASK)
                )
                for key_hash, share in shares.items()
            }

        return [
            cls(allocate_salt_buckets(key_set_index))
            for key_set_index in range(len(key_sets))
        ]

    @property
    def hashes(self) -> tuple[int, ...]:
        """The hashes of the hot keys."""
        return tuple(self.lanes)

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching hot keys. It is never null, because null keys also have a hash."""
        if not self:
            return F.lit(False)
        columns = ", ".join(f"`{key}`" for key in keys)
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt column: the input partition ID modulo the bucket count for hot keys, otherwise 0.

        Unlike a random salt, the partition ID is stable across task retries. Unlike a
        row hash, it also distributes duplicate rows.
        """
        return rows.withColumn(LANE, F.spark_partition_id() % self._lanes_of(keys))

    def replicate(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate hot key rows once per salt value to match ``spread``. Other rows get salt 0."""
        return lookup_df.withColumn(
            LANE, F.explode(F.sequence(F.lit(0), self._lanes_of(keys) - 1))
        )

    def _lanes_of(self, keys: Sequence[str]) -> Column:
        if not self:
            return F.lit(1)
        num_salts_by_hash = F.expr(
            f"map({', '.join(f'{key_hash}L, {num_salts}' for key_hash, num_salts in self.lanes.items())})"
        )
        return F.when(
            self.contain(keys), num_salts_by_hash[F.xxhash64(*keys)]
        ).otherwise(1)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to avoid skew.

    ``how`` must be inner, left, left_semi or left_anti. Pass ``busy`` to reuse previously detected hot keys.
    No broadcast hint is applied, but Spark may still broadcast the lookup table if it is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if busy is None:
        busy = HotKeys.find(rows, join_keys)
    if not busy:
        return rows.join(lookup_df, list(join_keys), how)
    return (
        busy.spread(rows, join_keys)
        .join(busy.replicate(lookup_df, join_keys), [*join_keys, LANE], how)
        .drop(LANE)
    )


def preaggregate_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch without a shuffle, recording their counts in ``copies``.

    Spark does a map-side combine for aggregations, but not for streaming deduplication or joins.
    This provides one, so that a heavily duplicated row does not overload the task that holds its state.
    """
    columns = rows.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "copies"]
            ).to_batches()

    return rows.mapInArrow(
        deduplicate_batches,
        StructType([*rows.schema, StructField("copies", LongType())]),
    )
