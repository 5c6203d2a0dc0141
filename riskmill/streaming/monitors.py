"""Streaming hourly metrics. The output tables have one row per hour, so each micro-batch rewrites them in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.functions import HOURS_PER_DAY, indicator
from riskmill.operators import quality
from riskmill.operators.scoring import score_payments, stg_transactions
from riskmill.sinks.table import KeyedTable, Load, Table
from riskmill.sources.feed import deduplicate_messages, get_envelope_columns
from riskmill.streaming.job import StreamJob


def _get_hourly_table(
    spark: SparkSession, path: str, hour_column: str, count_columns: Sequence[str]
) -> KeyedTable:
    def sum_by_hour(df: DataFrame) -> DataFrame:
        # Send only the aggregates to a single writer. With coalesce, it would build a hash table per shuffle partition.
        return (
            df.groupBy(hour_column)
            .agg(*[F.sum(name).alias(name) for name in count_columns])
            .repartition(1)
        )

    schema = ", ".join(f"{name} long" for name in (hour_column, *count_columns))
    return KeyedTable(spark, path, sum_by_hour, fold_share=0, schema=schema)


class HourlyActivity(StreamJob):
    """Update the dashboard's hourly metrics and route payments arriving after their hour closes to a late-data table.

    Lateness is based on the message's arrival hour rather than a watermark, so replays and consumer
    lag do not change the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        screen: Screen = DEFAULT_SCREEN,
        allowed_lateness_hours: int = HOURS_PER_DAY,
    ):
        super().__init__(spark, target)
        self.screen = screen
        self.open_hours = allowed_lateness_hours
        count_columns = ("txns", "frauds", "flagged", "late_txns")
        self.table = _get_hourly_table(
            spark, f"{target}/hourly_activity", "step_hour", count_columns
        )
        self.late = Table(spark, f"{target}/late_payments")

    def transform(self, feed_df: DataFrame) -> DataFrame:
        scored_df = score_payments(
            feed_df, self.screen, keep=get_envelope_columns(feed_df)
        ).dropna(subset=["step_hour"])
        return deduplicate_messages(scored_df).withColumn(
            "late", F.expr("arrival_hour - step_hour") > self.open_hours
        )

    def store(self, batch_df: DataFrame, load: Load) -> None:
        self.late.append(batch_df.filter("late").drop("late"), load)
        counts_df = batch_df.selectExpr(
            "step_hour",
            "bigint(NOT late) AS txns",
            "bigint(NOT late AND is_fraud <=> 1) AS frauds",
            "bigint(NOT late AND is_suspicious) AS flagged",
            "bigint(late) AS late_txns",
        )
        self.table.merge(self.table.combine(counts_df), load)


class QualityMonitor(StreamJob):
    """Run the staging data quality tests on every message, and report failures and redeliveries per arrival hour."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        count_columns = ("deliveries", "messages", *quality.STAGING_TESTS, "failing")
        self.table = _get_hourly_table(
            spark, f"{target}/feed_quality", "arrival_hour", count_columns
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Emit one row of 0/1 indicators per unique message and another per delivery."""
        staged_df = stg_transactions(feed_df, keep=get_envelope_columns(feed_df))
        failure_flags = [
            indicator(test.broken()).alias(name)
            for name, test in quality.STAGING_TESTS.items()
        ]
        any_failure = indicator(quality.fails_any_staging_test()).alias("failing")
        messages_df = deduplicate_messages(
            staged_df.select(
                *get_envelope_columns(feed_df),
                F.lit(1).alias("messages"),
                *failure_flags,
                any_failure,
            )
        )
        deliveries_df = staged_df.select("arrival_hour", F.lit(1).alias("deliveries"))
        return deliveries_df.unionByName(
            messages_df.drop("message_id"), allowMissingColumns=True
        ).fillna(0)

    def store(self, batch_df: DataFrame, load: Load) -> None:
        self.table.merge(self.table.combine(batch_df), load)
