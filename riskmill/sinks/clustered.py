"""A copy of a table clustered by one column so that filters on it can skip most files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.domain import TRANSACTION_TYPES
from riskmill.sinks.table import Table

_CLUSTER_COLUMN = "cluster_number"


def write_clustered(
    df: DataFrame,
    path: str,
    by: str = "type",
    values: Sequence[str] = TRANSACTION_TYPES,
) -> DataFrame:
    """Create or replace a clustered copy with one partition for each of ``values`` and one for all other values.

    Each task writes its rows directly to the output partitions, so there is no shuffle and a skewed
    value is written in parallel. The original column stays in the data files, so nulls and empty
    strings are preserved and invalid values cannot create extra partitions.
    """
    cluster_id = F.coalesce(F.array_position(F.lit(list(values)), F.col(by)), F.lit(0))
    table = Table(df.sparkSession, path, partition_by=[_CLUSTER_COLUMN])
    return table.replace(
        df.withColumn(_CLUSTER_COLUMN, cluster_id),
        notes={"by": by, "values": list(values)},
    ).drop(_CLUSTER_COLUMN)


def read_cluster(spark: SparkSession, path: str, value: str | None) -> DataFrame:
    """Read the rows whose clustering column equals ``value``, pruning all other partitions.

    A plain filter on the copy returns the same rows, but relies on file statistics for data skipping.
    """
    table = Table(spark, path)
    version = table.published()
    by = version.notes["by"]
    values = version.notes["values"]
    cluster_id = values.index(value) + 1 if value in values else 0
    return (
        table.read(version)
        .filter((F.col(_CLUSTER_COLUMN) == cluster_id) & F.col(by).eqNullSafe(value))
        .drop(_CLUSTER_COLUMN)
    )
