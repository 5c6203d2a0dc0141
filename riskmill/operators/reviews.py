"""Screening performance and backlog metrics derived from analyst reviews.

Reviews are aggregated to one row per message before being joined to the scored messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.domain import LABELS
from riskmill.functions import from_cents, to_cents
from riskmill.operators.evaluation import precision_recall


def decided_review_struct() -> Column:
    """Return a sortable review struct, or null if undecided. The maximum per message is its final review.

    Reviews sort by hour, with ties broken by review ID. A null hour sorts earliest.
    """
    return F.when(
        F.col("verdict").isin(*LABELS), F.struct("review_hour", "review_id", "verdict")
    )


def evaluate_after_review(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall against the ``original`` labels and the verdict-corrected ``reviewed`` labels."""
    verdicts = reviews.groupBy("message_id").agg(
        F.max(decided_review_struct())["verdict"].alias("verdict")
    )
    label_cols = [
        F.col("is_fraud").alias("original"),
        F.coalesce("verdict", "is_fraud").alias("reviewed"),
    ]
    unpivoted = messages.join(verdicts, "message_id", "left").unpivot(
        "is_suspicious", label_cols, "labels", "is_fraud"
    )
    return precision_recall(unpivoted, by=["labels"])


def compute_review_backlog(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count alerts raised and first reviewed per active hour, with the running count and amount of open alerts.

    A review dated before its alert closes it at the arrival hour. Reviews with a null hour are ignored.
    """
    first_reviews = reviews.groupBy("message_id").agg(
        F.min("review_hour").alias("reviewed_at")
    )
    alerts = messages.filter("is_suspicious").join(first_reviews, "message_id", "left")
    closed_at = F.when(
        F.isnotnull("reviewed_at"), F.greatest("reviewed_at", "arrival_hour")
    )
    hourly_changes = (
        alerts.withColumn("closed_at", closed_at)
        .selectExpr(
            "amount", "stack(2, arrival_hour, 1, closed_at, -1) AS (hour, change)"
        )
        .dropna(subset=["hour"])
        .groupBy("hour")
        .agg(
            F.expr("count_if(change > 0) AS raised"),
            F.expr("count_if(change < 0) AS reviewed"),
            F.sum(F.col("change") * F.coalesce(to_cents("amount"), F.lit(0.0))).alias(
                "cents"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    cumulative_window = Window.orderBy("hour")
    return hourly_changes.select(
        "hour",
        "raised",
        "reviewed",
        F.sum(F.expr("raised - reviewed")).over(cumulative_window).alias("open_alerts"),
        from_cents(F.sum("cents").over(cumulative_window)).alias("open_amount"),
    )
