"""Ingestion of payments into a raw table, from delivered files or by sampling a larger table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskmill.operators import parsing
from riskmill.operators.quality import DataQualityError
from riskmill.operators.sampling import LEGITIMATE_FRACTION, sample_keep_positives
from riskmill.operators.skew import limit_scan_partitions
from riskmill.sinks.table import Table
from riskmill.sources.deliveries import read_lines
from riskmill.sources.schemas import RAW_TRANSACTIONS

_LOAD_LOG = "file_name string, total_lines long, skipped long, quarantined long, stored long, in_scope long"


class LandingZone:
    """The raw, quarantine and load log tables for file ingestion, under one target directory."""

    def __init__(self, spark: SparkSession, target: str):
        self.raw = Table(spark, f"{target}/raw_transactions")
        self.quarantine = Table(spark, f"{target}/quarantined_lines")
        self.log = Table(spark, f"{target}/load_log", schema=_LOAD_LOG)


def land_files(
    spark: SparkSession, folder: str, target: str, in_folders: bool = False
) -> DataFrame:
    """Overwrite the raw table from a directory of payment files and return its rows.

    A single pass over the text writes payments and malformed lines to separate partitions and collects control
    totals. Both tables are published only if the row count and label sum of the payments read back from
    storage match those totals. See ``read_lines`` for ``in_folders``.
    """
    zone = LandingZone(spark, target)
    lines = parsing.parse_or_quarantine_lines(
        parsing.classify_lines(read_lines(spark, folder, in_folders))
    )
    source_totals = Observation()
    # Do not shuffle after observe(): upstream tasks are double-counted if recomputed after an executor is lost.
    observed = lines.observe(
        source_totals, F.count_if("well_formed").alias("row_count"), _sum_fraud_labels()
    )
    draft = Table(spark, zone.raw.path, partition_by=["well_formed"]).draft(observed)
    valid_partitions = {
        name: size for name, size in draft.folders.items() if name.endswith("=true")
    }
    payments_draft = replace(
        draft, schema=RAW_TRANSACTIONS.jsonValue(), folders=valid_partitions
    )
    if not valid_partitions:
        payments_draft = zone.raw.draft(zone.raw.read(payments_draft))

    stored = zone.raw.read(payments_draft)
    stored_totals = (
        stored.agg(F.count("*").alias("row_count"), _sum_fraud_labels())
        .first()
        .asDict()
    )
    if stored_totals != source_totals.get:
        raise DataQualityError(
            f"the files hold {source_totals.get}, but the stored table holds {stored_totals}"
        )
    zone.quarantine.replace(
        zone.raw.read(draft).filter("NOT well_formed").select("file_name", "line_text")
    )
    zone.raw.publish(payments_draft)
    return stored


def store_sample(
    raw: DataFrame, target: str, fraction: float = LEGITIMATE_FRACTION, seed: int = 0
) -> DataFrame:
    """Write all fraud rows and a fraction of the other payments, publishing only if no fraud rows were lost."""

    def validate_fraud_count(stored: DataFrame) -> None:
        expected, actual = (df.filter("isFraud = 1").count() for df in (raw, stored))
        if actual != expected:
            raise DataQualityError(f"the sample holds {actual} of {expected} frauds")

    sample = limit_scan_partitions(sample_keep_positives(raw, fraction, seed))
    return Table(raw.sparkSession, target).replace(
        sample, {"fraction": fraction, "seed": seed}, validate_fraud_count
    )


def _sum_fraud_labels() -> Column:
    """Sum fraud labels as decimals, because a corrupt file may contain values that overflow a 64-bit sum."""
    return F.sum(F.col("isFraud").cast("decimal(28,0)")).alias("frauds")
