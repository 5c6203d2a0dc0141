"""Readers for raw payments in files, catalog tables or tables published by this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.functions import row_hash
from riskmill.sinks.table import Table
from riskmill.sources.schemas import RAW_TRANSACTIONS

FILE_FORMATS = ("parquet", "orc", "csv", "json")
FORMATS = (*FILE_FORMATS, "table", "landed")


def scan_transactions(
    spark: SparkSession, source: str, format: str = "parquet"
) -> DataFrame:
    """Read the raw payments using their declared schema.

    ``source`` is a path for file formats, a catalog table name for ``table``, or the path of a table
    published by this library for ``landed``. Text formats must be well formed; ingest potentially
    malformed files through ``plans.landing`` first.
    """
    if format in FILE_FORMATS:
        options = (
            {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
            if format in ("csv", "json")
            else {}
        )
        return (
            spark.read.schema(RAW_TRANSACTIONS)
            .options(**options)
            .format(format)
            .load(source)
        )
    if format == "table":
        return spark.table(source).select(RAW_TRANSACTIONS.names).to(RAW_TRANSACTIONS)
    if format == "landed":
        return Table(spark, source).read().select(RAW_TRANSACTIONS.names)
    raise ValueError(f"unknown format {format!r}; choose one of {', '.join(FORMATS)}")


def fingerprint(spark: SparkSession, source: str, format: str = "parquet") -> str:
    """Return a short fingerprint that changes with the source, used to detect stale materialized models.

    Files are fingerprinted by path, size and modification time without reading their contents. A catalog
    table can be backed by any data source, so its rows are hashed instead.
    """
    if format == "landed":
        version = Table(spark, source).published()
        return f"{version.number}:{list(version.folders)[-1]}"
    if format == "table":
        hash_input_df = scan_transactions(spark, source, format)
    else:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source)
        )
        hash_input_df = files_df.select("path", "length", "modificationTime")
    count, digest = hash_input_df.agg(
        F.count("*"), F.sum(row_hash(hash_input_df.columns).cast("decimal(28,0)"))
    ).first()
    return f"{count}:{digest}"
