"""Shuffle a corpus of any size into training shards in two passes.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus, which is
split into shards. There is no global sort, and buckets are processed independently.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# Per-row memory overhead in bytes, excluding the values.
_ROW_OVERHEAD = 64
_RESIDUES = 1 << 16
_COPIES_PER_CHUNK = 10_000


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 24 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends only on row values and the arguments, not on
    partitioning, so task retries are deterministic. Every row is assigned, including those with null ids or
    texts, and duplicate rows are shuffled like any others. Empty input produces no rows.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    scratch = ScratchSpace(documents.sparkSession, "sharding")
    records = _hash_rows(documents.drop("shard", "slot"))
    hash_counts = scratch.save(
        records.groupBy("high", "low").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        ),
        copies=F.coalesce(F.sum("copies"), F.lit(0)),
        bytes=F.coalesce(F.sum("bytes"), F.lit(0)),
    )
    total_rows = hash_counts.totals["copies"]
    num_buckets = max(num_shards, math.ceil(hash_counts.totals["bytes"] / bucket_bytes))
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "high", "low", "copy"), F.lit(num_buckets)
    ).alias("bucket")

    sizes = (
        _explode_copies(hash_counts.rows)
        .groupBy(bucket)
        .agg(F.count("*").alias("rows"))
    )
    offsets = sizes.select(
        "bucket",
        (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("start"),
    )
    bucketed = _with_copy_numbers(records, hash_counts).select(
        bucket, "high", "low", "copy", "row"
    )

    schema = (
        StructType([records.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    # Spark passes timestamps in the session time zone but expects them back in UTC.
    arrow_schema = to_arrow_schema(schema)

    def shuffle_bucket(bucket_rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            bucket_rows, [(name, "ascending") for name in ("high", "low", "copy")]
        ).to_numpy()
        rng = np.random.default_rng([seed % 2**64, bucket_offset["bucket"][0].as_py()])
        shard, slot = _cut(
            bucket_offset["start"][0].as_py() + np.arange(len(order)),
            total_rows,
            num_shards,
        )
        return pa.table(
            [bucket_rows["row"].take(fisher_yates(order, rng)), shard, slot],
            schema=arrow_schema,
        )

    sharded = (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(
    documents: DataFrame, target: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle the documents, write them to ``target`` as Parquet partitioned by ``shard``, and read them back.

    The target path must not already exist. Rows within each file are sorted by slot.
    """
    sharded = shuffle_into_shards(documents, num_shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(target)


def fisher_yates(items: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of the items by swapping each position with itself or a later one."""
    shuffled = items.tolist()
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        shuffled[i], shuffled[j] = shuffled[j], shuffled[i]
    return np.array(shuffled, items.dtype)


def _hash_rows(documents: DataFrame) -> DataFrame:
    """Return each ``row`` with its estimated size in ``bytes`` and a 128-bit row hash as ``high`` and ``low``."""
    rows = documents.select(F.struct("*").alias("row"))
    serialized = rows.select(
        "row",
        "row.text",
        F.to_json(F.col("row").withField("text", F.lit(0))).alias("rest"),
    )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + F.octet_length("rest")
        + _ROW_OVERHEAD
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "rest", "text").alias(name) for name in ("high", "low")
    ]
    return serialized.select(*hash_columns, size.alias("bytes"), "row")


def _with_copy_numbers(records: DataFrame, hash_counts: MaterializedTable) -> DataFrame:
    """Add a ``copy`` index so that duplicate rows can hash to different buckets.

    This requires a shuffle, so it is limited to rows whose low hash bits match those of a duplicated row.
    """
    default_copies = records.select(
        "high", "low", "row", F.lit(0).cast("long").alias("copy")
    )
    if hash_counts.count == hash_counts.totals["copies"]:
        return default_copies
    residue = F.pmod("low", F.lit(_RESIDUES)).cast("int")
    duplicate_mask = bytearray(_RESIDUES)
    for (value,) in (
        hash_counts.rows.where("copies > 1").select(residue).distinct().collect()
    ):
        duplicate_mask[value] = 1
    maybe_duplicate = F.substring(
        F.lit(bytes(duplicate_mask)), residue + 1, 1
    ) == F.lit(b"\x01")
    grouped = records.where(maybe_duplicate).groupBy("high", "low")
    numbered_copies = _explode_copies(
        grouped.agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    )
    return default_copies.where(~maybe_duplicate).unionByName(
        numbered_copies.select(*default_copies.columns)
    )


def _explode_copies(counted: DataFrame) -> DataFrame:
    """A row per ``copy``. A flood of copies is dealt out in chunks first, so that no one task makes them all."""
    last_index = F.col("copies") - 1
    chunks = counted.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = F.sequence(
        "chunk", F.least(F.col("chunk") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return chunks.repartition("high", "chunk").withColumn(
        "copy", F.explode(copy_indices)
    )


def _cut(
    positions: np.ndarray, total: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global row positions to shards and slots. Remainder rows go to the first shards."""
    base_size, remainder = divmod(total, num_shards)
    shard_offsets = np.arange(num_shards) * base_size + np.minimum(
        np.arange(num_shards), remainder
    )
    shard = np.searchsorted(shard_offsets, positions, side="right") - 1
    return shard.astype(np.int32), positions - shard_offsets[shard]
