"""Incremental loads from the feed into stored tables.

Each table commits its high-water mark (the last arrival hour loaded) together with its rows.
A load reads only messages after that mark, so it is idempotent and safe to replay or restart. A redelivered
message keeps its original arrival hour, so it does not need to be deduplicated against stored history.
Load an hour only once it is complete, because later loads do not revisit it.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.functions import HOURS_PER_DAY, day_number
from riskmill.operators import star
from riskmill.operators.scoring import score_payments
from riskmill.sinks.table import FOLD_SHARE, KeyedTable, Load, Table, Version
from riskmill.sources.feed import deduplicate_messages, get_envelope_columns

FEED_SOURCE = "transaction_feed"


def score_feed(feed: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Score and deduplicate feed messages, keeping each message's ID and arrival hour."""
    return deduplicate_messages(
        score_payments(feed, screen, keep=get_envelope_columns(feed))
    )


def compute_load_boundaries(df: DataFrame, hour_col: str, loads: int) -> list[int]:
    """Split a backlog into ``loads`` equal periods and return their end hours, or [] if it has no hours."""
    min_hour, max_hour = df.agg(F.min(hour_col), F.max(hour_col)).first()
    return (
        []
        if min_hour is None
        else [
            min_hour + (max_hour - min_hour) * i // loads for i in range(1, loads + 1)
        ]
    )


def store_fact(raw: DataFrame, path: str, screen: Screen = DEFAULT_SCREEN) -> Table:
    """Write a standalone fact table from the raw table. Use ``Warehouse`` to load a full star schema."""
    fact = Table(raw.sparkSession, path)
    fact.replace(
        star.fct_transactions(score_payments(raw, screen)), {"screen": asdict(screen)}
    )
    return fact


def append_feed(fact: Table, feed: DataFrame, through_hour: int) -> bool:
    """Append payments that arrived by ``through_hour`` to the fact table. Return False if already loaded."""
    return fact.append(
        star.fct_transactions(score_new_messages(fact, feed, through_hour)),
        Load(FEED_SOURCE, through_hour),
    )


def get_account_table(
    spark: SparkSession, path: str, compaction_ratio: float = FOLD_SHARE
) -> KeyedTable:
    """Return the account dimension table, compacted once pending loads reach ``compaction_ratio`` of its size."""
    return KeyedTable(spark, path, star.combine_accounts, compaction_ratio)


def store_accounts(
    raw: DataFrame, path: str, screen: Screen = DEFAULT_SCREEN
) -> KeyedTable:
    """Write the account dimension from the raw table, as the base that feed loads are merged into."""
    accounts = get_account_table(raw.sparkSession, path)
    accounts.replace(
        star.dim_accounts(score_payments(raw, screen)), {"screen": asdict(screen)}
    )
    return accounts


def upsert_accounts(accounts: KeyedTable, feed: DataFrame, through_hour: int) -> bool:
    """Update existing senders and insert new ones. The measures are additive, so the raw table is not needed."""
    return accounts.merge(
        star.dim_accounts(score_new_messages(accounts, feed, through_hour)),
        Load(FEED_SOURCE, through_hour),
    )


def score_new_messages(table: Table, feed: DataFrame, through_hour: int) -> DataFrame:
    """Score the messages not yet loaded into the table, using the settings it was built with."""
    version = table.published()
    return score_feed(
        filter_unloaded_messages(feed, version, through_hour),
        Screen(**version.notes["screen"]),
    )


def filter_unloaded_messages(
    feed: DataFrame, version: Version, through_hour: int
) -> DataFrame:
    """Return messages that arrived after the table's high-water mark, up to and including ``through_hour``."""
    arrived = feed.filter(F.col("arrival_hour") <= through_hour)
    return (
        arrived.filter(F.col("arrival_hour") > version.loads[FEED_SOURCE])
        if FEED_SOURCE in version.loads
        else arrived
    )


class DailySummary:
    """Metrics by day and payment type, partitioned by day so late-arriving payments rewrite only their own days."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=["day_number"])

    def build(self, raw: DataFrame, screen: Screen = DEFAULT_SCREEN) -> None:
        """Aggregate the raw table, overwriting any existing summary."""
        payments = _select_daily_summary_inputs(
            score_payments(raw, screen), added=False
        )
        self.table.replace(
            _aggregate_daily_summary(payments), {"screen": asdict(screen)}
        )

    def backfill(self, raw: DataFrame, feed: DataFrame) -> list[int]:
        """Recompute the days for which ``feed`` has payments missing from the summary.

        ``feed`` must be the full feed to date. Distinct sender counts are not additive, so those days are
        recomputed from both inputs. Return the affected days; if there are none, the table is unchanged.
        """
        version = self.table.published()
        loaded_counts = self.table.read(version).selectExpr(
            "day_number", "-added_txns AS missing"
        )
        screen = Screen(**version.notes["screen"])
        late_payments = _select_daily_summary_inputs(
            score_feed(feed, screen), added=True
        )
        deltas = (
            late_payments.selectExpr("day_number", "1L AS missing")
            .unionByName(loaded_counts)
            .groupBy("day_number")
        )
        stale_days = deltas.agg(F.sum("missing").alias("missing")).filter("missing > 0")
        days = sorted(row.day_number for row in stale_days.collect())
        if days:
            # A range predicate on the stored column enables file skipping; a filter on the derived day would not.
            pruned_raw = raw.filter(
                F.col("step").between(
                    (days[0] - 2) * HOURS_PER_DAY, days[-1] * HOURS_PER_DAY
                )
            )
            payments = _select_daily_summary_inputs(
                score_payments(pruned_raw, screen), added=False
            ).unionByName(late_payments)
            self.table.replace_partitions(
                _aggregate_daily_summary(
                    payments.filter(F.col("day_number").isin(days))
                )
            )
        return days


def _select_daily_summary_inputs(scored: DataFrame, added: bool) -> DataFrame:
    return scored.dropna(subset=["step_hour"]).select(
        day_number("step_hour").alias("day_number"),
        "transaction_type",
        "origin_account",
        "is_suspicious",
        "is_fraud",
        F.lit(added).alias("added"),
    )


def _aggregate_daily_summary(payments: DataFrame) -> DataFrame:
    return (
        payments.groupBy("day_number", "transaction_type")
        .agg(
            F.count("*").alias("txns"),
            F.count_if("added").alias("added_txns"),
            F.count_if("is_suspicious").alias("flagged"),
            F.expr("count_if(is_fraud = 1) AS frauds"),
            F.count_distinct("origin_account").alias("senders"),
        )
        .withColumn(
            "restated", F.max("added_txns").over(Window.partitionBy("day_number")) > 0
        )
    )
