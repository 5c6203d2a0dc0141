"""Star schema models: a fact table of scored transactions, with time, account and transaction type dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions import (
    account_type,
    day_number,
    from_cents,
    money_sum,
    relative_time,
    rounded_ratio,
    to_cents,
)
from riskmill.functions.money import merge_money_parts, money_parts, sum_of_parts
from riskmill.operators.scoring import BALANCE_ERROR_COLUMNS, FLAG_COLUMNS

DIMENSION_KEYS = ("step_hour", "origin_account", "transaction_type")
MEASURES = (
    "amount",
    *BALANCE_ERROR_COLUMNS,
    "risk_score",
    *FLAG_COLUMNS,
    "is_suspicious",
    "is_fraud",
)


def fct_transactions(mart: DataFrame) -> DataFrame:
    """Return one row per scored transaction, with its dimension keys, destination account and measures."""
    return mart.selectExpr(*DIMENSION_KEYS, "dest_account", *MEASURES)


def hourly_counts(staged: DataFrame, *more: Column) -> DataFrame:
    """Count transactions by hour, type and fraud label into a ``payments`` column.

    The time and type dimensions can be built from this aggregate alone.
    ``more`` holds additional aggregate expressions to compute in the same scan.
    """
    return staged.groupBy("step_hour", "transaction_type", "is_fraud").agg(
        F.count("*").alias("payments"), *more
    )


def dim_time(staged: DataFrame) -> DataFrame:
    """Return the day number and hour of day for each distinct ``step_hour``. Gaps are not filled."""
    return staged.select("step_hour").distinct().withColumns(relative_time("step_hour"))


def dim_transaction_types(staged: DataFrame, counted: bool = False) -> DataFrame:
    """Return the volume and fraud rate of each transaction type, including types that are never scored.

    Set ``counted`` when the input is pre-aggregated by ``hourly_counts`` rather than one row per transaction.
    """
    txns_sql, frauds_sql = (
        ("sum(payments)", "sum(payments * is_fraud)")
        if counted
        else ("count(*)", "sum(is_fraud)")
    )
    return (
        staged.groupBy("transaction_type")
        .agg(
            F.expr(txns_sql).alias("total_transactions"),
            F.expr(frauds_sql).alias("fraud_transactions"),
        )
        .withColumn(
            "fraud_rate",
            rounded_ratio("fraud_transactions", "total_transactions", places=4),
        )
    )


def dim_accounts(scored: DataFrame, *more: Column) -> DataFrame:
    """Return the account type, volume, fraud count and suspicious rate of each sender in the mart or fact table.

    Senders rarely repeat, so this has nearly as many rows as the fact table and must never be broadcast.
    ``more`` holds additional aggregate expressions over the columns that ``combine_accounts`` sums.
    """
    return combine_accounts(
        scored.selectExpr(
            "origin_account",
            "1L AS total_transactions",
            "amount AS total_amount_sent",
            "is_fraud AS fraud_transactions",
            "bigint(is_suspicious) AS flagged_transactions",
        ),
        *more,
    )


def combine_accounts(parts: DataFrame, *more: Column) -> DataFrame:
    """Merge partial aggregates of the account dimension, such as stored rows and those of an incremental load."""
    return (
        parts.groupBy("origin_account")
        .agg(
            account_type("origin_account").alias("account_type"),
            F.sum("total_transactions").alias("total_transactions"),
            money_sum("total_amount_sent").alias("total_amount_sent"),
            F.sum("fraud_transactions").alias("fraud_transactions"),
            F.sum("flagged_transactions").alias("flagged_transactions"),
            *more,
        )
        .withColumn("suspicious_rate", _suspicious_rate())
    )


def dim_accounts_history(scored: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of each sender's cumulative totals.

    Transactions are pre-aggregated by day, so even a hot key's window partition has at most one row per day.
    """
    daily_totals = (
        scored.dropna(subset=["origin_account", "step_hour"])
        .groupBy("origin_account", day_number("step_hour").alias("valid_from_day"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_suspicious").alias("flagged"),
            F.sum(to_cents("amount")).alias("cents"),
        )
    )
    account_window = Window.partitionBy("origin_account").orderBy("valid_from_day")
    return daily_totals.select(
        "origin_account",
        "valid_from_day",
        (F.lead("valid_from_day").over(account_window) - 1).alias("valid_to_day"),
        F.sum("txns").over(account_window).alias("total_transactions"),
        F.sum("flagged").over(account_window).alias("flagged_transactions"),
        from_cents(F.sum("cents").over(account_window)).alias("total_amount_sent"),
    ).withColumn("suspicious_rate", _suspicious_rate())


def get_accounts_as_of(history: DataFrame, day: int) -> DataFrame:
    """Return a point-in-time snapshot of the account history as of the end of ``day``."""
    return history.filter(
        (F.col("valid_from_day") <= day)
        & (F.coalesce("valid_to_day", F.lit(day)) >= day)
    )


def build_star_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of totals by day, transaction type and account type. Null marks a rolled-up dimension.

    A distinct count in a cube would shuffle every sender eight times. Instead, each sender is counted
    at its first occurrence overall, per day and per type. Because a sender has only one account type, this
    makes the sender counts additive and reduces the cube's input to a few rows per day.
    """
    sender_totals = (
        fact.dropna(subset=["origin_account", "step_hour"])
        .groupBy(
            "origin_account",
            day_number("step_hour").alias("day_number"),
            "transaction_type",
        )
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_suspicious").alias("flagged"),
            F.sum("is_fraud").alias("frauds"),
            money_parts("amount").alias("money"),
        )
    )

    def is_first(*partition_cols: str) -> Column:
        window = Window.partitionBy("origin_account", *partition_cols).orderBy(
            "day_number", "transaction_type"
        )
        return F.row_number().over(window) == 1

    first_flags = {
        "overall": is_first(),
        "per_day": is_first("day_number"),
        "per_type": is_first("transaction_type"),
    }
    cell_totals = (
        sender_totals.withColumns(first_flags)
        .groupBy(
            "day_number",
            "transaction_type",
            account_type("origin_account").alias("account_type"),
        )
        .agg(
            F.count("*").alias("per_cell"),
            *[F.count_if(name).alias(name) for name in first_flags],
            *[F.sum(name).alias(name) for name in ("txns", "flagged", "frauds")],
            merge_money_parts("money").alias("money"),
        )
    )
    all_days = F.grouping("day_number") == 1
    all_types = F.grouping("transaction_type") == 1
    sender_count = (
        F.when(all_days & all_types, F.sum("overall"))
        .when(all_days, F.sum("per_type"))
        .when(all_types, F.sum("per_day"))
        .otherwise(F.sum("per_cell"))
    )
    return cell_totals.cube("day_number", "transaction_type", "account_type").agg(
        F.sum("txns").alias("txns"),
        F.sum("flagged").alias("flagged"),
        sender_count.alias("senders"),
        F.sum("frauds").alias("frauds"),
        sum_of_parts("money").alias("total_amount"),
    )


def _suspicious_rate() -> Column:
    return rounded_ratio("flagged_transactions", "total_transactions", places=3)
