"""Alert triage: routing, prioritization, case grouping and supporting evidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, FRAUD_TYPES, MAX_SCORE, Screen
from riskmill.functions import (
    HOURS_PER_DAY,
    day_number,
    from_cents,
    indicator,
    to_cents,
)
from riskmill.operators.ordering import with_running_totals
from riskmill.operators.scoring import mart_suspicious_activity
from riskmill.operators.skew import skew_join


def route() -> Column:
    """Return ``auto_action`` for an alert that triggers every rule (near-certain fraud), otherwise ``review``."""
    return F.when(F.col("risk_score") == MAX_SCORE, "auto_action").otherwise("review")


def build_triage_queue(scored: DataFrame) -> DataFrame:
    """Assign each alert a route and rank it by descending amount within that route's daily queue.

    There are only a few, very large queues, so a window partitioned by queue would run on only a few tasks.
    Instead, the distinct amounts are ranked in range buckets and the ranks are joined back to the alerts.
    """
    queue_key = F.struct(
        route().alias("route"), day_number("step_hour").alias("day_number")
    )
    alerts = scored.filter("is_suspicious").select(
        queue_key.alias("queue"),
        "step_hour",
        "origin_account",
        "dest_account",
        "amount",
    )
    amount_counts = alerts.groupBy("amount", "queue").agg(F.count("*").alias("alerts"))
    ranked = with_running_totals(
        amount_counts,
        ["queue"],
        ["amount"],
        {"down_to_here": "alerts"},
        descending=True,
    )
    priorities = ranked.selectExpr(
        "amount", "queue", "down_to_here - alerts + 1 AS priority"
    )
    return skew_join(alerts, priorities, ["amount", "queue"], "left").select(
        "queue.*", "priority", "step_hour", "origin_account", "dest_account", "amount"
    )


def group_alerts_into_cases(
    scored: DataFrame, max_gap_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Sessionize each sender's alerts into cases, so that consecutive alerts are investigated together.

    A new case starts when more than ``max_gap_hours`` have passed since the sender's previous alert. Alerts
    are pre-aggregated by hour, so even a hot key's window partition has at most one row per hour.
    """
    hourly_alerts = (
        scored.filter(
            "is_suspicious AND origin_account IS NOT NULL AND step_hour IS NOT NULL"
        )
        .groupBy("origin_account", "step_hour")
        .agg(
            F.count("*").alias("alerts"),
            F.sum(to_cents("amount")).alias("cents"),
            F.max("risk_score").alias("top_score"),
            F.expr("count_if(is_fraud = 1) AS frauds"),
        )
    )
    account_window = Window.partitionBy("origin_account").orderBy("step_hour")
    is_same_case = (
        F.col("step_hour") - F.lag("step_hour").over(account_window) <= max_gap_hours
    )
    return (
        hourly_alerts.withColumn("opens", 1 - indicator(is_same_case))
        .withColumn("case_number", F.sum("opens").over(account_window))
        .groupBy("origin_account", "case_number")
        .agg(
            F.min("step_hour").alias("first_step"),
            F.max("step_hour").alias("last_step"),
            F.sum("alerts").alias("alerts"),
            from_cents(F.sum("cents")).alias("total_amount"),
            F.max("top_score").alias("top_score"),
            F.sum("frauds").alias("frauds"),
        )
    )


def find_alert_evidence(
    staged: DataFrame, screen: Screen = DEFAULT_SCREEN, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return the transactions each account sent or received within ``hours`` of its alerts, with the nearest alert.

    Each alert hour gets the interval of hours closer to it than to the account's other alerts, with ties going to
    the earlier alert. The intervals do not overlap, so the range join cannot fan out when several alerts are nearby.
    """
    scored = mart_suspicious_activity(staged.dropna(subset=["step_hour"]), screen)
    transactions = scored.withColumn(
        "is_alert",
        F.col("is_suspicious") & F.col("transaction_type").isin(*FRAUD_TYPES),
    )
    alerts = (
        transactions.filter("is_alert")
        .selectExpr("origin_account AS account", "step_hour AS alert_step")
        .dropna()
    )
    step = F.col("alert_step")
    account_window = Window.partitionBy("account").orderBy("alert_step")
    intervals = alerts.distinct().withColumns(
        {
            "first": F.greatest(
                step - hours,
                F.shiftright(F.lag(step).over(account_window) + step, 1) + 1,
            ),
            "last": F.least(
                step + hours, F.shiftright(step + F.lead(step).over(account_window), 1)
            ),
        }
    )
    ledger_entries = transactions.selectExpr(
        "step_hour",
        "transaction_type",
        "amount",
        """stack(2, origin_account, 'out', dest_account, is_alert <=> true, dest_account, 'in', origin_account, false)
           AS (account, direction, counterparty, is_alert)""",
    )

    def time_bin(hour_col: str) -> Column:
        return F.floor(F.col(hour_col) / (2 * hours + 1))

    binned_entries = ledger_entries.dropna(subset=["account"]).withColumn(
        "period", time_bin("step_hour")
    )
    binned_intervals = intervals.withColumn(
        "period", F.explode(F.sequence(time_bin("first"), time_bin("last")))
    )
    return (
        skew_join(binned_entries, binned_intervals, ["account", "period"])
        .filter("step_hour BETWEEN first AND last")
        .select(
            "account",
            "direction",
            "step_hour",
            "transaction_type",
            "amount",
            "counterparty",
            step,
            "is_alert",
        )
    )
