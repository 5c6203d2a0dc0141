"""Detect patterns in account behaviour over time. All functions take staged or scored payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.domain import STRUCTURING_BAND
from riskmill.functions import HOURS_PER_DAY, from_cents, money_sum, to_cents
from riskmill.functions.money import HALF_CENT
from riskmill.operators.ordering import (
    TrailingAggregate,
    with_previous_row,
    with_trailing_aggregates,
)


def sub_threshold_transfers(
    staged: DataFrame, band: tuple[float, float] = STRUCTURING_BAND
) -> DataFrame:
    """Return transfers at or just under the reporting limit, which may indicate structuring."""
    return staged.filter(
        (F.col("transaction_type") == "TRANSFER") & F.col("amount").between(*band)
    )


def account_velocity(staged: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """Compute, per payment, the sender's count and volume over the trailing ``hours`` and time since last activity.

    The order within an hour is unknown, so all payments of the same hour are in each other's window.
    """
    payments = staged.select("origin_account", "step_hour", "amount").dropna(
        subset=["origin_account", "step_hour"]
    )
    aggregates = {
        "txns": TrailingAggregate(F.sum, F.lit(1), start=1 - hours),
        "cents": TrailingAggregate(F.sum, to_cents("amount"), start=1 - hours),
        "previous_step": TrailingAggregate(F.max, F.col("step_hour"), end=-1),
    }
    return with_trailing_aggregates(
        payments, ["origin_account"], "step_hour", aggregates
    ).select(
        *payments.columns,
        F.col("txns").alias(f"txns_{hours}h"),
        from_cents("cents").alias(f"amount_{hours}h"),
        F.expr("step_hour - previous_step AS hours_since_previous"),
    )


def amount_vs_sender_history(
    features: DataFrame, min_history: int = 3, multiple: float = 5
) -> DataFrame:
    """Return payments above ``multiple`` times their sender's mean amount over strictly earlier hours."""
    payments = (
        features.select("origin_account", "step_hour", "amount")
        .dropna()
        .filter("amount > 0")
    )
    prior_aggregates = {
        "prior_txns": TrailingAggregate(F.sum, F.lit(1), end=-1),
        "prior_cents": TrailingAggregate(F.sum, to_cents("amount"), end=-1),
    }
    prior_txns = F.col("prior_txns")
    prior_cents = F.col("prior_cents")
    # Compare in cents and without division, so that an amount exactly at the limit is excluded.
    is_outlier = (prior_txns >= min_history) & (
        to_cents("amount") * prior_txns > prior_cents * multiple
    )
    return (
        with_trailing_aggregates(
            payments, ["origin_account"], "step_hour", prior_aggregates
        )
        .filter(is_outlier)
        .select(
            *payments.columns,
            prior_txns,
            (from_cents(prior_cents) / prior_txns).alias("prior_mean"),
        )
        .withColumn("ratio", F.expr("amount / prior_mean"))
    )


def find_structuring_bursts(
    staged: DataFrame,
    hours: int = HOURS_PER_DAY,
    band: tuple[float, float] = STRUCTURING_BAND,
    min_count: int = 2,
) -> DataFrame:
    """Find senders with a burst of sub-threshold transfers and return each sender's earliest peak window.

    Transfers are pre-aggregated by hour, so a sender's window partition has at most one row per hour.
    """
    by_hour = (
        sub_threshold_transfers(staged, band)
        .dropna(subset=["origin_account", "step_hour"])
        .groupBy("origin_account", "step_hour")
        .agg(F.count("*").alias("txns"), F.sum(to_cents("amount")).alias("cents"))
    )
    sender_window = Window.partitionBy("origin_account")
    trailing_window = sender_window.orderBy("step_hour").rangeBetween(1 - hours, 0)
    trailing_totals = by_hour.select(
        "origin_account",
        F.sum("txns").over(trailing_window).alias("peak_transfers"),
        from_cents(F.sum("cents").over(trailing_window)).alias("peak_amount"),
        F.min("step_hour").over(trailing_window).alias("first_step"),
        F.col("step_hour").alias("last_step"),
        F.sum("txns").over(sender_window).alias("total_transfers"),
    )
    return (
        trailing_totals.filter(F.col("peak_transfers") >= min_count)
        .withColumn(
            "place",
            F.row_number().over(
                sender_window.orderBy(F.desc("peak_transfers"), "last_step")
            ),
        )
        .filter("place = 1")
        .drop("place")
    )


def find_balance_continuity_gaps(staged: DataFrame) -> DataFrame:
    """Find payments whose opening balance differs from the closing balance of the sender's previous payment.

    Payments within an hour are ordered by descending balance, since spending reduces the balance.
    """
    payments = staged.selectExpr(
        "origin_account",
        "step_hour",
        "-origin_balance_before AS negated_opening",
        "-origin_balance_after AS negated_closing",
    ).dropna()
    return (
        with_previous_row(
            payments,
            "origin_account",
            ["step_hour", "negated_opening"],
            ["negated_closing"],
            "previous",
        )
        .selectExpr(
            "origin_account",
            "step_hour",
            "previous.step_hour AS previous_step",
            "0 - previous.negated_closing AS previous_balance",
            "0 - negated_opening AS opening_balance",
        )
        .withColumn("gap", F.expr("opening_balance - previous_balance"))
        .filter(F.abs("gap") >= HALF_CENT)
    )


def select_transfer_and_cash_out_legs(
    staged: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select incoming transfers and outgoing cash-outs, both keyed by the intermediary ``via_account``."""
    return (
        staged.filter("transaction_type IN ('TRANSFER', 'CASH_OUT') AND amount > 0")
        .withColumn("incoming", F.col("transaction_type") == "TRANSFER")
        .selectExpr(
            *keep,
            "incoming",
            "if(incoming, dest_account, origin_account) AS via_account",
            "if(incoming, origin_account, dest_account) AS counterparty",
            "amount",
            "step_hour",
        )
        .dropna(subset=["via_account", "step_hour"])
    )


def match_cash_outs_to_transfers(
    staged: DataFrame, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Match cash-outs to transfers of the same amount into the account up to ``hours`` earlier.

    Each matched cash-out has its latest matching transfer and the match count. Both payment types share one
    window partition per account and amount, so matches are counted without a pairwise join.
    """
    match_priority = F.expr(
        "struct(-step_hour AS recency, counterparty IS NULL AS anonymous, counterparty)"
    )
    aggregates = {
        "candidates": TrailingAggregate(
            F.sum, F.expr("bigint(incoming)"), start=-hours
        ),
        "latest": TrailingAggregate(
            F.min, F.when(F.col("incoming"), match_priority), start=-hours
        ),
    }
    return (
        with_trailing_aggregates(
            select_transfer_and_cash_out_legs(staged),
            ["via_account", "amount"],
            "step_hour",
            aggregates,
        )
        .filter("NOT incoming AND candidates > 0")
        .selectExpr(
            "latest.counterparty AS source_account",
            "via_account",
            "counterparty AS cash_out_dest",
            "amount",
            "-latest.recency AS transfer_step",
            "step_hour AS cash_out_step",
            "candidates",
        )
    )


def build_receiver_profiles(scored: DataFrame) -> DataFrame:
    """Compute each receiving account's payment, alert, fraud and sender counts, and its amounts received and sent.

    Both sides are aggregated to one row per account before the join, so the join key is not skewed.
    """
    total_amount = money_sum("amount")
    received = (
        scored.dropna(subset=["dest_account"])
        .groupBy("dest_account")
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_suspicious").alias("flagged"),
            F.expr("count_if(is_fraud = 1) AS frauds"),
            F.count_distinct("origin_account").alias("senders"),
            total_amount.alias("amount_received"),
        )
    )
    sent = scored.groupBy(F.col("origin_account").alias("dest_account")).agg(
        total_amount.alias("amount_sent")
    )
    return received.join(sent, "dest_account", "left").fillna(
        0.0, ["amount_received", "amount_sent"]
    )
