"""Exploratory profiling queries on the raw table, using its source column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from riskmill.domain import STRUCTURING_BAND
from riskmill.functions import rounded_ratio, total_where
from riskmill.operators.behaviour import sub_threshold_transfers
from riskmill.operators.grids import pad_key_combinations
from riskmill.operators.ordering import number_rows
from riskmill.operators.scoring import stg_transactions
from riskmill.operators.skew import limit_scan_partitions

# Number of top transactions to inspect per requested sender when deriving the amount pre-filter.
_CANDIDATES_PER_SENDER = 50


def scan_columns(
    raw: DataFrame, columns: Sequence[str] = ("type", "amount")
) -> DataFrame:
    """Select the given columns, allowing column pruning on columnar sources."""
    return raw.select(*columns)


def load_totals(raw: DataFrame) -> DataFrame:
    """Return the row count and fraud count used to validate a load."""
    return raw.agg(F.count("*").alias("row_count"), F.sum("isFraud").alias("frauds"))


def count_payments_of_type(
    raw: DataFrame, transaction_type: str = "TRANSFER"
) -> DataFrame:
    """Count transactions of the given type."""
    return raw.filter(F.col("type") == transaction_type).agg(F.count("*").alias("txns"))


def fraud_pct_by_type(raw: DataFrame) -> DataFrame:
    """Return the fraud percentage per type, highest first, to identify which types are worth scoring."""
    return (
        raw.groupBy("type")
        .agg(F.count("*").alias("txns"), F.sum("isFraud").alias("frauds"))
        .withColumn("fraud_pct", rounded_ratio(F.col("frauds") * 100, "txns", places=3))
        .orderBy(F.desc("fraud_pct"), "type")
    )


def find_top_repeat_senders(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top senders by transaction count, excluding those with only one transaction."""
    counts = raw.groupBy("nameOrig").agg(F.count("*").alias("n"))
    return counts.filter("n > 1").orderBy(F.desc("n"), "nameOrig").limit(limit)


def find_structuring_accounts(
    raw: DataFrame, band: tuple[float, float] = STRUCTURING_BAND, min_count: int = 2
) -> DataFrame:
    """Return senders with at least ``min_count`` transfers at or just under the reporting threshold, over all time."""
    return (
        sub_threshold_transfers(stg_transactions(raw), band)
        .groupBy(F.col("origin_account").alias("nameOrig"))
        .agg(F.count("*").alias("sub_threshold_transfers"))
        .filter(F.col("sub_threshold_transfers") >= min_count)
        .orderBy(F.desc("sub_threshold_transfers"), "nameOrig")
    )


def largest_txn_per_account(raw: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return each sender's largest transaction, keeping the top ``limit`` by amount (all if None).

    Grouping by sender would shuffle almost the whole table, so a first scan takes only the largest
    transactions. If they cover ``limit`` senders, the last sender's amount is a lower bound that the
    second scan filters on before the shuffle. Otherwise, all rows are aggregated.
    """
    transactions = raw.select("nameOrig", "type", "amount")
    if limit is None:
        return _largest_per_sender(transactions)

    def get_top_senders(df: DataFrame) -> DataFrame:
        return (
            _largest_per_sender(df).orderBy(F.desc("amount"), "nameOrig").limit(limit)
        )

    candidates = get_top_senders(
        limit_scan_partitions(transactions)
        .orderBy(F.desc("amount"))
        .limit(limit * _CANDIDATES_PER_SENDER)
    ).collect()
    min_amount = (
        candidates[-1].amount if candidates and len(candidates) == limit else None
    )
    return get_top_senders(
        transactions
        if min_amount is None
        else transactions.filter(F.col("amount") >= min_amount)
    )


def running_txn_count(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Number each sender's transactions by hour, then amount. Set ``limit`` for a sorted preview."""
    numbered = number_rows(raw, "nameOrig", ["step", "amount"], "txn_number")
    return (
        numbered
        if limit is None
        else numbered.orderBy("nameOrig", "txn_number").limit(limit)
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count in ``copies``."""
    return (
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")).filter("copies > 1")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two versions of a keyless table, with both counts."""
    combined = before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )
    count_exprs = F.expr("count_if(NOT _after) AS copies_before"), F.expr(
        "count_if(_after) AS copies_after"
    )
    return (
        combined.groupBy(*before.columns)
        .agg(*count_exprs)
        .filter("copies_before != copies_after")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency, minimum and maximum.

    String columns report minimum and maximum length. All columns are unpivoted and counted in one scan,
    with a separate value column per type so that numbers are not rounded or cast to strings.
    """
    sql_types = ("bigint", "double", "string")

    def build_stack_row(name: str, data_type: DataType) -> str:
        target_type = (
            "bigint"
            if isinstance(data_type, IntegralType)
            else "double" if isinstance(data_type, NumericType) else "string"
        )
        return ", ".join(
            [
                f"'{name}'",
                *[
                    f"{sql_type}({f'`{name}`' if sql_type == target_type else 'NULL'})"
                    for sql_type in sql_types
                ],
            ]
        )

    stack_args = ", ".join(
        build_stack_row(field.name, field.dataType) for field in df.schema
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, whole, fraction, text)"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.count("*").alias("copies")
    )
    value_or_length = F.expr("coalesce(fraction, whole, length(text))")
    return (
        pad_key_combinations(value_counts, column_name=df.columns)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            total_where(value_or_length.isNull(), "copies").alias("null_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.max(
                F.when(value_or_length.isNotNull(), F.col("copies")).otherwise(0)
            ).alias("top_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def _largest_per_sender(transactions: DataFrame) -> DataFrame:
    """Return each sender's largest transaction. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    largest = F.expr("min(struct(amount IS NULL, -amount, type, amount)) AS largest")
    return (
        transactions.groupBy("nameOrig")
        .agg(largest)
        .select("nameOrig", "largest.type", "largest.amount")
    )
