"""Readers for the five input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.sources import schemas
from riskmill.sources.feed import read_feed, read_reviews
from riskmill.sources.transactions import scan_transactions


def get_raw_path(data_dir: str) -> str:
    """Return the path to the raw payments in ``data_dir``."""
    return f"{data_dir}/raw_transactions.parquet"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payments. There is no primary key: identical rows are separate payments."""
    return scan_transactions(spark, get_raw_path(data_dir))


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new payments as delivered by the message queue, including redeliveries."""
    return read_feed(spark, f"{data_dir}/transaction_feed.parquet")


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst verdicts on payments from the feed."""
    return read_reviews(spark, f"{data_dir}/label_reviews.parquet")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of delivered payment files."""
    return spark.read.schema(schemas.LANDING_LINES).parquet(
        f"{data_dir}/landing_lines.parquet"
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service's website sessions, each with its nested hits."""
    return spark.read.schema(schemas.WEB_SESSIONS).parquet(
        f"{data_dir}/web_sessions.parquet"
    )
