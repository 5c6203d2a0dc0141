"""Readers that load delivered payment files as raw text so malformed lines can be preserved verbatim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.functions.paths import percent_decode
from riskmill.sources.feed import create_stream_reader


def read_lines(
    spark: SparkSession, input_dir: str, multipart: bool = False
) -> DataFrame:
    """Read every line in a directory as ``file_name`` and ``line_text``. Large files are read in splits.

    With ``multipart``, each delivery is a directory of part files at any depth, as written by a
    distributed export, and ``file_name`` is the name of that directory.
    """
    return _with_file_name(
        spark.read.text(input_dir, recursiveFileLookup=multipart), multipart
    )


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    multipart: bool = False,
) -> DataFrame:
    """Stream the same columns as ``read_lines``, processing each file once as it arrives."""
    return _with_file_name(
        create_stream_reader(spark, files_per_batch).text(input_dir), multipart
    )


def _with_file_name(text_df: DataFrame, multipart: bool) -> DataFrame:
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    file_name = percent_decode(parent_dir if multipart else "_metadata.file_name")
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )
