"""Detect counterparty patterns that single-payment rules cannot capture.

Payments are pre-aggregated by hour before any window, so a window partition's size is bounded by
the time span regardless of the account's volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.domain import REPORTING_LIMIT
from riskmill.functions import HOURS_PER_DAY, from_cents, to_cents
from riskmill.operators.scoring import filter_fraud_types

_ACCOUNT_PAIR_KEYS = ("dest_account", "origin_account")


def find_pass_through_hours(
    staged: DataFrame,
    hours: int = HOURS_PER_DAY,
    min_amount: float = REPORTING_LIMIT,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Find hours in which an account sends money and its outflow roughly matches transfers received within ``hours``.

    Totals are compared, so this also detects intermediaries that split or pool funds, or retain a fee.
    Outflow counts as forwarded only up to the amount already received within the window. An account whose
    outflow since the first inflow exceeds that total by more than the tolerance is spending its own funds and is excluded.
    """
    payments = filter_fraud_types(staged).filter(
        "amount > 0 AND NOT origin_account <=> dest_account"
    )
    legs = payments.withColumn("cents", to_cents("amount")).selectExpr(
        "step_hour",
        """stack(2, origin_account, 0D, cents, if(transaction_type = 'TRANSFER', dest_account, NULL), cents, 0D)
           AS (account, received, sent)""",
    )
    by_hour = (
        legs.dropna()
        .groupBy("account", "step_hour")
        .agg(*[F.sum(c).alias(c) for c in ("received", "sent")])
    )
    account_window = Window.partitionBy("account").orderBy("step_hour")
    trailing_window = account_window.rangeBetween(1 - hours, 0)
    running_totals = {
        "balance": F.sum(F.expr("received - sent")).over(account_window),
        "spent": F.sum("sent").over(account_window),
    }
    trailing_totals = {
        "cents_in": F.sum("received").over(trailing_window),
        # Any increase over the window's minimum balance has not been forwarded.
        "cents_held": F.col("balance") - F.min("balance").over(trailing_window),
        "cents_since": F.col("spent")
        - F.min(F.expr("if(received > 0, spent - sent, NULL)")).over(trailing_window),
    }
    cents_in = F.col("cents_in")
    cents_out = F.least("cents_since", F.expr("cents_in - cents_held"))
    return (
        by_hour.withColumns(running_totals)
        .withColumns(trailing_totals)
        .filter((F.col("sent") > 0) & (from_cents(cents_in) >= min_amount))
        .filter(cents_out * 100 >= cents_in * (100 - tolerance_percent))
        .filter(F.col("cents_since") * 100 <= cents_in * (100 + tolerance_percent))
        .withColumns(
            {"amount_in": from_cents(cents_in), "amount_out": from_cents(cents_out)}
        )
        .select("account", "step_hour", "amount_in", "amount_out")
    )


def find_fan_in_bursts(
    staged: DataFrame, hours: int = HOURS_PER_DAY, min_senders: int = 3
) -> DataFrame:
    """Find accounts that receive transfers from many distinct senders within ``hours``, each with its earliest peak.

    A sender contributes +1 at each transfer and -1 when it leaves the window or the sender's next one replaces it.
    The running sum of these deltas is the exact distinct sender count, without collecting a set of senders.
    """
    transfers = staged.filter(
        "transaction_type = 'TRANSFER' AND origin_account != dest_account"
    )
    pair_hours = transfers.select(*_ACCOUNT_PAIR_KEYS, "step_hour").dropna().distinct()
    next_transfer_hour = F.lead("step_hour").over(
        Window.partitionBy(*_ACCOUNT_PAIR_KEYS).orderBy("step_hour")
    )
    deltas = (
        pair_hours.withColumn(
            "until", F.least(next_transfer_hour, F.col("step_hour") + hours)
        )
        .selectExpr(
            "dest_account", "stack(2, step_hour, 1, until, -1) AS (peak_step, change)"
        )
        .groupBy("dest_account", "peak_step")
        .agg(F.sum("change").alias("change"))
    )
    receiver_window = Window.partitionBy("dest_account")
    return (
        deltas.withColumn(
            "peak_senders", F.sum("change").over(receiver_window.orderBy("peak_step"))
        )
        .filter(F.col("peak_senders") >= min_senders)
        .withColumn(
            "place",
            F.row_number().over(
                receiver_window.orderBy(F.desc("peak_senders"), "peak_step")
            ),
        )
        .filter("place = 1")
        .select("dest_account", "peak_senders", "peak_step")
    )


def new_payee_risk(scored: DataFrame) -> DataFrame:
    """Compare alerts and fraud for new and known payees. A payee is new if the sender had not paid it in an earlier hour.

    This shows whether a new-payee rule would improve the screen. Unlabelled payments make a payee
    known, but are excluded from the fraud rate.
    """
    conditions = {
        "txns": "true",
        "flagged": "is_suspicious",
        "frauds": "is_fraud = 1",
        "legitimate": "is_fraud = 0",
    }
    by_hour = (
        scored.dropna(subset=[*_ACCOUNT_PAIR_KEYS, "step_hour"])
        .groupBy(*_ACCOUNT_PAIR_KEYS, "step_hour", "transaction_type")
        .agg(
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        by_hour.withColumn(
            "new_payee",
            F.col("step_hour")
            == F.min("step_hour").over(Window.partitionBy(*_ACCOUNT_PAIR_KEYS)),
        )
        .groupBy("transaction_type", "new_payee")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("fraud_rate", F.expr("try_divide(frauds, frauds + legitimate)"))
    )
