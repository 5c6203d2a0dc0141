"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mask secrets and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

The first stage drops null and empty texts, and the second drops duplicate rows. When a stage is run on its own,
see its operator's documentation for how it handles these, null ids and extra columns. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.llm.byte_pairs import encode_texts
from riskmill.llm.decontamination import drop_contaminated
from riskmill.llm.near_duplicates import drop_near_duplicates
from riskmill.llm.quality_rules import drop_low_quality
from riskmill.llm.queries import read_table
from riskmill.llm.secret_scan import redact_secrets
from riskmill.session import create_session
from riskmill.sinks.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates, which share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the modified documents. No rows are dropped."""
    masked_df = redact_secrets(docs.select(F.struct("*").alias("original"), "text"))
    original = F.col("original")
    length = F.length("text").cast("long")
    n_chars = F.when(F.col("text") != original["text"], length).otherwise(
        original["n_chars"]
    )
    updated = original.withField("text", F.col("text")).withField("n_chars", n_chars)
    return masked_df.select(updated.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens`` columns."""
    return encode_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    scratch = ScratchSpace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for _, stage in STAGES:
        materialized = scratch.advance(materialized, stage(spark, docs, sf_dir))
        docs = materialized.rows
    return docs


def main() -> None:
    """Run the pipeline from a shell or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="a path that is still free, for the encoded documents"
    )
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
