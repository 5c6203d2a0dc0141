"""Helpers for reports with a fixed set of rows, such as one per threshold, even when no payments match."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def cross_join_settings(counts: DataFrame, **settings: Sequence) -> DataFrame:
    """Cross join a small table of counts with every combination of settings, adding one column per setting.

    An all-null row is appended, so that grouping by the settings yields every combination even for empty input.
    """
    return _explode_combinations(
        counts.unionByName(_null_row(counts), allowMissingColumns=True), settings
    )


def pad_key_combinations(counts: DataFrame, **keys: Sequence) -> DataFrame:
    """Append a null-padded row for every combination of key values, so that each one appears after grouping."""
    return counts.unionByName(
        _explode_combinations(_null_row(counts), keys), allowMissingColumns=True
    )


def _null_row(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select()


def _explode_combinations(
    df: DataFrame, values_by_column: dict[str, Sequence]
) -> DataFrame:
    for name, values in values_by_column.items():
        distinct_values = F.lit(list(dict.fromkeys(values)))
        if all(isinstance(value, int) for value in values):
            distinct_values = distinct_values.cast("array<bigint>")
        df = df.withColumn(name, F.explode(distinct_values))
    return df
