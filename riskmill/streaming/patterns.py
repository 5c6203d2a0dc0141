"""Streaming detection of patterns that span multiple payments.

Partial aggregation runs before the shuffle, so a high-volume sender costs one state update per batch.
Only the rows that changed are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.domain import STRUCTURING_BAND
from riskmill.functions import (
    HOURS_PER_DAY,
    money_parts,
    money_sum,
    sum_of_parts,
    window_starts,
)
from riskmill.operators.behaviour import (
    select_transfer_and_cash_out_legs,
    sub_threshold_transfers,
)
from riskmill.operators.scoring import stg_transactions
from riskmill.sinks.table import KeyedTable, Load, Table
from riskmill.sources.feed import deduplicate_messages, get_envelope_columns
from riskmill.streaming.job import StreamJob

_CASE_SCHEMA = "origin_account string, sub_threshold_transfers long, total_amount double, first_step long, last_step long"
_WINDOW_SCHEMA = "origin_account string, window_start long, txns long, total_amount double, max_amount double"
_PAIR_SCHEMA = "transfer_id long, cash_out_id long, via_account string, amount double, hours_between long"


def _get_latest_state_table(
    spark: SparkSession, path: str, schema: str, *keys: str
) -> KeyedTable:
    """Return a table that keeps the latest state for each key.

    The first column after the keys acts as the version, so it must be a count that increases with every update.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        state = F.struct(*df.columns[len(keys) :])
        return (
            df.groupBy(*keys)
            .agg(F.max(state).alias("latest"))
            .select(*keys, "latest.*")
        )

    return KeyedTable(spark, path, keep_latest, schema=schema)


def _stage_feed(feed: DataFrame) -> DataFrame:
    return stg_transactions(feed, keep=get_envelope_columns(feed))


def _deduplicate_payments(staged: DataFrame) -> DataFrame:
    return deduplicate_messages(
        staged.dropna(subset=["origin_account"]),
        "origin_account",
        "step_hour",
        "amount",
    )


class StructuringCases(StreamJob):
    """Open a case as soon as a sender reaches ``min_count`` sub-threshold transfers, and upsert later changes."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        band: tuple[float, float] = STRUCTURING_BAND,
        min_count: int = 2,
    ):
        super().__init__(spark, target)
        self.band = band
        self.min_count = min_count
        self.table = _get_latest_state_table(
            spark, f"{target}/structuring_cases", _CASE_SCHEMA, "origin_account"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            _deduplicate_payments(sub_threshold_transfers(_stage_feed(feed), self.band))
            .groupBy("origin_account")
            .agg(
                F.count("*").alias("sub_threshold_transfers"),
                money_sum("amount").alias("total_amount"),
                F.min("step_hour").alias("first_step"),
                F.max("step_hour").alias("last_step"),
            )
            .filter(F.col("sub_threshold_transfers") >= self.min_count)
        )

    def store(self, batch: DataFrame, load: Load) -> None:
        self.table.merge(batch, load)


class VelocityWindows(StreamJob):
    """Maintain each sender's payment count and volume for sliding event-time windows with more than one payment.

    Most senders pay once, so the state store holds only message ids, not windows. Each message is aggregated into
    a single stored *pane*, one slide long, and each batch recomputes the windows it affects from their panes.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        hours: int = HOURS_PER_DAY,
        slide: int = 6,
    ):
        super().__init__(spark, target)
        self.starts = window_starts("step_hour", hours, slide)
        self.reach = hours - slide
        self.panes = Table(spark, f"{target}/velocity_panes")
        keys = ("origin_account", "window_start")
        self.table = _get_latest_state_table(
            spark, f"{target}/velocity_windows", _WINDOW_SCHEMA, *keys
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return _deduplicate_payments(_stage_feed(feed).dropna(subset=["step_hour"]))

    def store(self, batch: DataFrame, load: Load) -> None:
        aggs = (
            F.count("*").alias("txns"),
            money_parts("amount").alias("money"),
            F.max("amount").alias("largest"),
        )
        self.panes.append(
            batch.groupBy("origin_account", self.starts[0].alias("step_hour")).agg(
                *aggs
            ),
            load,
        )

        def assign_windows(df: DataFrame) -> DataFrame:
            return df.withColumn("window_start", F.explode(self.starts))

        min_start, max_start = batch.agg(
            F.min(self.starts[0]), F.max(self.starts[0])
        ).first()
        panes_in_range = self.panes.read().filter(
            F.col("step_hour").between(min_start - self.reach, max_start + self.reach)
        )
        sender_panes = panes_in_range.join(
            batch.select("origin_account").distinct(), "origin_account", "left_semi"
        )
        batch_markers = batch.select("origin_account", "step_hour")
        windows = assign_windows(
            sender_panes.unionByName(batch_markers, allowMissingColumns=True)
        ).groupBy("origin_account", "window_start")
        totals = windows.agg(
            F.sum("txns").alias("txns"),
            sum_of_parts("money").alias("total_amount"),
            F.max("largest").alias("max_amount"),
            F.bool_or(F.isnull("txns")).alias("touched"),
        )
        self.table.merge(totals.filter("touched AND txns > 1").drop("touched"), load)


class TransferCashOuts(StreamJob):
    """Store each pair of a transfer and a cash-out of the same amount from its receiver within ``hours``.

    The two may arrive in either order. The join key includes an event-time bucket as well as account and amount, so
    an account that moves the same amount all month neither becomes a hot key nor is joined to its full history.
    Each key is also salted over a ``lanes`` by ``lanes`` grid of state keys: a transfer is replicated across one row
    and a cash-out across one column, so each pair matches exactly once. Do not change ``lanes`` after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        hours: int = HOURS_PER_DAY,
        lanes: int = 3,
    ):
        super().__init__(spark, target)
        self.hours = hours
        self.lanes = lanes
        self.table = Table(spark, f"{target}/transfer_cash_outs", schema=_PAIR_SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        legs = select_transfer_and_cash_out_legs(
            _stage_feed(feed), keep=get_envelope_columns(feed)
        )

        def build_join_side(condition: str, side: str, other_side: str) -> DataFrame:
            deduplicated = deduplicate_messages(
                legs.filter(condition), "step_hour", "via_account", "amount"
            )
            salt = F.pmod(F.hash("message_id"), F.lit(self.lanes))
            all_salts = F.explode(F.lit(list(range(self.lanes))))
            salted = deduplicated.select(
                "*", salt.alias(f"{side}_lane"), all_salts.alias(f"{other_side}_lane")
            )
            return salted.withColumnsRenamed(
                {"message_id": f"{side}_id", "step_hour": f"{side}_step"}
            )

        def to_time_bucket(step_expr: str) -> Column:
            return F.floor(F.expr(step_expr) / (self.hours + 1))

        buckets = F.sequence(
            to_time_bucket("transfer_step"),
            to_time_bucket(f"transfer_step + {self.hours:d}"),
        )
        transfers = build_join_side("incoming", "transfer", "cash_out").withColumn(
            "period", F.explode(buckets)
        )
        cash_outs = build_join_side("NOT incoming", "cash_out", "transfer").withColumn(
            "period", to_time_bucket("cash_out_step")
        )
        return (
            transfers.join(
                cash_outs,
                ["via_account", "amount", "period", "transfer_lane", "cash_out_lane"],
            )
            .withColumn("hours_between", F.expr("cash_out_step - transfer_step"))
            .filter(F.col("hours_between").between(0, self.hours))
            .select(
                "transfer_id", "cash_out_id", "via_account", "amount", "hours_between"
            )
        )

    def store(self, batch: DataFrame, load: Load) -> None:
        self.table.append(batch, load)
