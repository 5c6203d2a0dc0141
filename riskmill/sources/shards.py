"""Date-sharded tables: ``<prefix>20170801``, ``<prefix>20170802`` and so on."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmill.functions.paths import percent_decode
from riskmill.sinks.files import HadoopPath
from riskmill.sources.schemas import SESSION_SHARD


def write_shards(df: DataFrame, output_dir: str, day_column: str = "shard_day") -> str:
    """Write a new table with one shard per day in a single pass, and return the shard path prefix.

    Each task writes its own rows for each day, so a skewed day does not bottleneck on a single task.
    """
    df.write.partitionBy(day_column).parquet(output_dir)
    return f"{output_dir}/{day_column}="


def scan_shards(
    spark: SparkSession,
    prefix: str,
    start: str,
    end: str,
    schema: StructType = SESSION_SHARD,
) -> DataFrame:
    """Read the shards with a suffix from ``start`` to ``end`` inclusive, adding the suffix as a ``day`` column.

    Suffixes are compared lexicographically. Shards are pruned by name, so files in other shards are
    never listed. Days without a shard are skipped.
    """
    parent_dir, name_prefix = prefix.rsplit("/", 1)
    shard_names = HadoopPath(spark, parent_dir).names(f"{name_prefix}*")
    shard_paths = [
        f"{parent_dir}/{name}"
        for name in shard_names
        if start <= unquote(name.removeprefix(name_prefix)) <= end
    ]
    shard_name = percent_decode(
        F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    suffix = percent_decode(F.substr(shard_name, F.lit(len(name_prefix) + 1)))
    return (
        spark.read.schema(schema)
        .parquet(*shard_paths)
        .select(*schema.names, suffix.alias("day"))
    )
