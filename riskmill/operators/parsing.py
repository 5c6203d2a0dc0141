"""Parse raw CSV lines into typed payments, in batch or streaming DataFrames.

Spark's CSV reader is not used: it cannot distinguish an invalid number, which only nulls one field, from a line
with the wrong field count, which must be quarantined, and it accepts NaN and Infinity as amounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from riskmill.domain import FRAUD_TYPES
from riskmill.functions import safe_cast
from riskmill.sources.schemas import RAW_TRANSACTIONS

HEADER = ",".join(RAW_TRANSACTIONS.names)
OUTCOMES = SKIPPED, QUARANTINED, STORED = ("skipped", "quarantined", "stored")

_NUMBER_FIELDS = [field for field in RAW_TRANSACTIONS if field.dataType != StringType()]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and assign it exactly one ``outcome``.

    Blank lines and headers are skipped wherever they appear. A line with the wrong number of fields
    is quarantined. Quoted fields are not supported.
    """
    has_all_fields = F.size("fields") == len(RAW_TRANSACTIONS)
    outcome = (
        F.when(_is_skipped(), SKIPPED)
        .when(has_all_fields, STORED)
        .otherwise(QUARANTINED)
    )
    return lines.withColumn("fields", F.split("line_text", ",")).withColumn(
        "outcome", outcome
    )


def typed_field(name: str) -> Column:
    """Cast a field of a classified line to its raw schema type. Empty fields and invalid numbers become null."""
    field = RAW_TRANSACTIONS[name]
    if field in _NUMBER_FIELDS:
        return safe_cast(_raw_field_text(field), field.dataType.typeName())
    return F.nullif(_raw_field_text(field), F.lit(""))


def parse_payments(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse well-formed lines into the raw schema, preceded by the columns named in ``keep``."""
    well_formed = classified.filter(F.col("outcome") == STORED)
    return well_formed.select(
        *keep, *[typed_field(name).alias(name) for name in RAW_TRANSACTIONS.names]
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, with their source file names."""
    return classified.filter(F.col("outcome") == QUARANTINED).select(
        "file_name", "line_text"
    )


def parse_or_quarantine_lines(classified: DataFrame) -> DataFrame:
    """Parse and quarantine in one pass. Populate the raw columns if ``well_formed``, else the file name and line text."""
    is_well_formed = F.col("outcome") == STORED
    return classified.filter(~_is_skipped()).select(
        is_well_formed.alias("well_formed"),
        *[
            F.when(is_well_formed, typed_field(name)).alias(name)
            for name in RAW_TRANSACTIONS.names
        ],
        *[
            F.when(~is_well_formed, F.col(name)).alias(name)
            for name in ("file_name", "line_text")
        ],
    )


def outcome_counts() -> list[Column]:
    """Build aggregate expressions that count the classified lines for each outcome."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]


def load_log(classified: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, and its payments that are in scope for scoring."""
    in_scope = (F.col("outcome") == STORED) & typed_field("type").isin(*FRAUD_TYPES)
    return classified.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        *outcome_counts(),
        F.count_if(in_scope).alias("in_scope"),
    )


def conversion_report(classified: DataFrame) -> DataFrame:
    """Report blank, converted and failed counts, and the maximum value, for each file and numeric column."""
    numeric_cols = [field.name for field in _NUMBER_FIELDS]
    column_stats = [
        F.struct(
            F.count_if(F.trim(_raw_field_text(field)) == "").alias("blank"),
            F.count(field.name).alias("converted"),
            F.max(field.name).cast("double").alias("max_value"),
        ).alias(field.name)
        for field in _NUMBER_FIELDS
    ]
    return (
        parse_payments(classified, keep=["file_name", "fields"])
        .groupBy("file_name")
        .agg(F.count("*").alias("lines"), *column_stats)
        .unpivot(["file_name", "lines"], numeric_cols, "column_name", "tally")
        .selectExpr(
            "file_name",
            "column_name",
            "tally.blank",
            "tally.converted",
            "lines - tally.blank - tally.converted AS failed",
            "tally.max_value",
        )
    )


def _is_skipped() -> Column:
    return (F.trim("line_text") == "") | (F.col("line_text") == HEADER)


def _raw_field_text(field: StructField) -> Column:
    return F.expr(f"get(fields, {RAW_TRANSACTIONS.names.index(field.name)})")
