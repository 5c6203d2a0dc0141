"""Reporting queries on the star schema, for dashboard tiles and post-build checks.

Every top-k report uses its key as the final tiebreaker, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions import money_sum

ACTIVITY_COLUMNS = ("txns", "frauds", "flagged")


def activity(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Count total, fraudulent and flagged transactions per group. All dashboard tiles share these measures."""
    return fact.groupBy(*group_cols).agg(*_activity_measures())


def scorecards(fact: DataFrame) -> DataFrame:
    """Return the overall transaction, fraud and flagged counts."""
    return activity(fact).toDF("total_transactions", "total_fraud", "total_flagged")


def aggregate_activity_by_type(fact: DataFrame) -> DataFrame:
    """Aggregate activity by transaction type, including the fraud rate among labelled transactions."""
    return fact.groupBy("transaction_type").agg(
        *_activity_measures(), F.avg("is_fraud").alias("fraud_rate")
    )


def compute_fraud_rate_by_type(fact: DataFrame) -> DataFrame:
    """Return the fraud rate of each scored transaction type, highest first."""
    return (
        aggregate_activity_by_type(fact)
        .drop("flagged")
        .orderBy(F.desc("fraud_rate"), "transaction_type")
    )


def hourly_activity(fact: DataFrame) -> DataFrame:
    """Return transaction and fraud counts per elapsed hour, in time order. Empty hours are omitted."""
    return activity(fact, "step_hour").drop("flagged").orderBy("step_hour")


def aggregate_activity_by_hour_of_day(
    fact: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Aggregate activity by hour of day, pre-aggregating the fact table before joining the time dimension."""
    hourly = activity(fact, "step_hour").join(dim_time, "step_hour")
    return hourly.groupBy("hour_of_day").agg(
        *[F.sum(measure).alias(measure) for measure in ACTIVITY_COLUMNS]
    )


def build_hour_of_day_profile(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return transaction and fraud counts per hour of day, sorted by hour."""
    return (
        aggregate_activity_by_hour_of_day(fact, dim_time)
        .drop("flagged")
        .orderBy("hour_of_day")
    )


def get_most_flagged_accounts(dim_account: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top account dimension rows by flagged transaction count, then total amount sent."""
    return dim_account.orderBy(
        F.desc("flagged_transactions"), F.desc("total_amount_sent"), "origin_account"
    ).limit(limit)


def report_top_accounts_by_flags(dim_account: DataFrame, limit: int = 25) -> DataFrame:
    """Return the most flagged accounts for analysts, without the fraud label counts."""
    return get_most_flagged_accounts(dim_account.drop("fraud_transactions"), limit)


def top_accounts_by_rate(dim_account: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top accounts by suspicious rate, then transaction count."""
    return dim_account.orderBy(
        F.desc("suspicious_rate"), F.desc("total_transactions"), "origin_account"
    ).limit(limit)


def first_time_steps(dim_time: DataFrame, limit: int = 30) -> DataFrame:
    """Return the first rows of the time dimension, for spot-checking the day boundary."""
    return dim_time.orderBy("step_hour").limit(limit)


def types_by_fraud_rate(dim_type: DataFrame) -> DataFrame:
    """Sort the type dimension by descending fraud rate."""
    return dim_type.orderBy(F.desc("fraud_rate"), "transaction_type")


def compute_type_volume_with_rate(fact: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Join transaction counts per type to the dimension's fraud rate, as a check that the tables join."""
    return (
        activity(fact, "transaction_type")
        .join(dim_type, "transaction_type")
        .select("transaction_type", "fraud_rate", "txns")
        .orderBy(F.desc("txns"), "transaction_type")
    )


def summarize_scores(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by type and risk score, giving control totals for comparing builds."""
    return (
        fact.groupBy("transaction_type", "risk_score")
        .agg(*_activity_measures(), money_sum("amount").alias("total_amount"))
        .select(
            "transaction_type",
            "risk_score",
            "txns",
            "flagged",
            "frauds",
            "total_amount",
        )
    )


def _activity_measures() -> list[Column]:
    return [
        F.expr("count(*) AS txns"),
        F.expr("sum(is_fraud) AS frauds"),
        F.expr("sum(bigint(is_suspicious)) AS flagged"),
    ]
