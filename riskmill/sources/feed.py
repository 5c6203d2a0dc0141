"""Readers for the payment message feed and analyst reviews.

The queue has at-least-once delivery. A redelivery is an exact duplicate of the original message,
including ``arrival_hour``, and may arrive arbitrarily late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskmill.operators.skew import preaggregate_duplicates
from riskmill.sources.schemas import LABEL_REVIEWS, TRANSACTION_FEED

# Limits the micro-batch size when a stream is catching up on a backlog.
BYTES_PER_BATCH = 8 * 2**30


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed's Parquet files as a batch DataFrame, including redeliveries."""
    return spark.read.schema(TRANSACTION_FEED).parquet(path)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews' Parquet files as a batch DataFrame."""
    return spark.read.schema(LABEL_REVIEWS).parquet(path)


def get_envelope_columns(messages_df: DataFrame) -> list[str]:
    """Return the names of the queue metadata columns present in ``messages_df``."""
    return [
        name for name in ("message_id", "arrival_hour") if name in messages_df.columns
    ]


def deduplicate_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a batch or stream by ``message_id``, keeping the ID and ``columns`` (all columns by default).

    Filter first and pass only the required columns, because all remaining data is shuffled.
    """
    projected_df = (
        messages_df.select("message_id", *columns) if columns else messages_df
    )
    if projected_df.isStreaming:
        projected_df = preaggregate_duplicates(projected_df).drop("copies")
    return projected_df.dropDuplicates(["message_id"])


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader with micro-batches limited by size or file count."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed's Parquet files. Jobs keep every emitted ID in state, so arrival order does not matter."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(TRANSACTION_FEED)
        .parquet(input_dir)
    )


def stream_reviews(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the reviews' Parquet files."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(LABEL_REVIEWS)
        .parquet(input_dir)
    )
