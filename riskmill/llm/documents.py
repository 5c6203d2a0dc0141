"""Helpers for keying and filtering the rows of a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.operators.skew import skew_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a short, non-null ``key`` shared by rows with the same ID and text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Convert each document to a ``key`` and a ``row`` struct, avoiding name collisions with temporary columns."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``rejected``."""
    return skew_join(
        to_keyed_rows(documents),
        rejected.select("key").distinct(),
        ["key"],
        "left_anti",
    ).select("row.*")
