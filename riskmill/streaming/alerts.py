"""Streaming jobs that raise alerts on incoming payments and track their review status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.operators.scoring import score_payments
from riskmill.operators.skew import skew_join, preaggregate_duplicates
from riskmill.operators.star import dim_accounts
from riskmill.operators.triage import route
from riskmill.sinks.bucketed import BucketedTable
from riskmill.sinks.table import KeyedTable, Load, Table
from riskmill.sources.feed import deduplicate_messages, get_envelope_columns
from riskmill.streaming.job import StreamJob

_ALERT_SCHEMA = """message_id long, step_hour long, origin_account string, amount double, risk_score long, route string,
             prior_transactions long, prior_flagged long"""
_STATUS_SCHEMA = """message_id long, arrival_hour long, risk_score long, timely_reviews long, hours_to_review long,
             overdue boolean"""


def _get_suspicious_messages(feed_df: DataFrame, screen: Screen) -> DataFrame:
    """Return suspicious messages. Filtering before deduplication keeps only alert IDs in the state store."""
    return score_payments(feed_df, screen, keep=get_envelope_columns(feed_df)).filter(
        "is_suspicious"
    )


def store_sender_records(scored_df: DataFrame, path: str) -> BucketedTable:
    """Write the account history used to enrich alerts, derived from a mart or fact table and bucketed by sender."""
    history_df = dim_accounts(scored_df).select(
        "origin_account", "total_transactions", "flagged_transactions"
    )
    return BucketedTable.write(history_df, path, "origin_account")


class ScoreAlerts(StreamJob):
    """Write one alert per suspicious feed message, enriched with the sender's history from ``accounts``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        accounts: BucketedTable,
        screen: Screen = DEFAULT_SCREEN,
    ):
        super().__init__(spark, target)
        self.screen = screen
        self.accounts = accounts
        self.table = Table(spark, f"{target}/alerts", schema=_ALERT_SCHEMA)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        columns = ("step_hour", "origin_account", "amount", "risk_score")
        return deduplicate_messages(
            _get_suspicious_messages(feed_df, self.screen), *columns
        ).withColumn("route", route())

    def store(self, batch_df: DataFrame, load: Load) -> None:
        """Enrich and append alerts. The dimension is far larger than a batch, so only the senders' buckets are read."""
        history_df = self.accounts.rows_for(batch_df).selectExpr(
            "origin_account",
            "total_transactions AS prior_transactions",
            "flagged_transactions AS prior_flagged",
        )
        prior_counts = [
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("prior_transactions", "prior_flagged")
        ]
        self.table.append(
            skew_join(batch_df, history_df, ["origin_account"], "left").select(
                *batch_df.columns, *prior_counts
            ),
            load,
        )


class ReviewOutcomes(StreamJob):
    """Track each alert's review status by joining the feed and review streams, regardless of which arrives first.

    A review is timely if it occurs within ``deadline_hours`` of the payment's arrival. An alert is
    marked overdue until it has a timely review.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        screen: Screen = DEFAULT_SCREEN,
        deadline_hours: int = 48,
    ):
        super().__init__(spark, target)
        self.screen = screen
        self.deadline_hours = deadline_hours
        self.table = KeyedTable(
            spark, f"{target}/alert_status", _combine_status, schema=_STATUS_SCHEMA
        )

    def transform(self, feed_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        """Emit a status row for each timely review and an idempotent placeholder row for each alert delivery."""
        deliveries_df = _get_suspicious_messages(feed_df, self.screen)
        alerts_df = deduplicate_messages(deliveries_df, "arrival_hour", "risk_score")
        review_delay = F.expr("review_hour - arrival_hour")
        reviewed_df = (
            alerts_df.join(
                preaggregate_duplicates(reviews_df.select("message_id", "review_hour")),
                "message_id",
            )
            .filter(review_delay.between(0, self.deadline_hours))
            .select(
                *alerts_df.columns,
                F.col("copies").alias("timely_reviews"),
                review_delay.alias("hours_to_review"),
            )
        )
        placeholder_df = deliveries_df.select(
            *alerts_df.columns, F.lit(0).alias("timely_reviews")
        )
        return reviewed_df.unionByName(placeholder_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, load: Load) -> None:
        self.table.merge(_combine_status(batch_df), load)


def _combine_status(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("message_id", "arrival_hour", "risk_score")
        .agg(
            F.sum("timely_reviews").alias("timely_reviews"),
            F.min("hours_to_review").alias("hours_to_review"),
        )
        .withColumn("overdue", F.col("timely_reviews") == 0)
    )
