"""Staging, features and risk scoring. All transformations are row-level and work in batch or streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, FRAUD_TYPES, RULES, Screen
from riskmill.functions import indicator

# Maps raw column names to staging column names.
STAGING_COLUMN_MAP = {
    "step": "step_hour",
    "type": "transaction_type",
    "amount": "amount",
    "nameOrig": "origin_account",
    "oldbalanceOrg": "origin_balance_before",
    "newbalanceOrig": "origin_balance_after",
    "nameDest": "dest_account",
    "oldbalanceDest": "dest_balance_before",
    "newbalanceDest": "dest_balance_after",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

FLAG_COLUMNS = tuple(f"flag_{rule}" for rule in RULES)
BALANCE_COLUMNS = (
    "origin_balance_before",
    "origin_balance_after",
    "dest_balance_before",
    "dest_balance_after",
)
BALANCE_ERROR_COLUMNS = ("error_balance_orig", "error_balance_dest")
BALANCE_ERROR_SQL = (
    "origin_balance_after + amount - origin_balance_before AS error_balance_orig",
    "dest_balance_before + amount - dest_balance_after AS error_balance_dest",
)


def stg_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename raw columns to their staging names. ``keep`` lists extra columns to pass through."""
    return raw.selectExpr(
        *keep,
        *[
            f"{raw_name} AS {staged_name}"
            for raw_name, staged_name in STAGING_COLUMN_MAP.items()
        ],
    )


def filter_fraud_types(
    staged: DataFrame, types: Sequence[str] = FRAUD_TYPES
) -> DataFrame:
    """Filter to the transaction types in which fraud occurs."""
    return staged.filter(F.col("transaction_type").isin(*types))


def add_balance_errors(staged: DataFrame) -> DataFrame:
    """Add signed origin and destination balance errors, which are near 0 when balances reconcile with the amount."""
    return staged.selectExpr("*", *BALANCE_ERROR_SQL)


def int_transactions_features(staged: DataFrame) -> DataFrame:
    """Return the transactions in scope for scoring, with their balance errors."""
    return add_balance_errors(filter_fraud_types(staged))


def compute_raw_balance_errors(raw: DataFrame) -> DataFrame:
    """Return the feature rows with raw column names, for consumers that use the source schema."""
    return int_transactions_features(stg_transactions(raw)).toDF(
        *STAGING_COLUMN_MAP, *BALANCE_ERROR_COLUMNS
    )


def flag_zero_dest_balance(features: DataFrame) -> DataFrame:
    """Flag transactions where the destination balance is zero both before and after."""
    has_zero_balance = F.expr("dest_balance_before = 0 AND dest_balance_after = 0")
    return features.withColumn("flag_zero_dest_balance", indicator(has_zero_balance))


def flag_origin_emptied(features: DataFrame) -> DataFrame:
    """Flag positive-amount transactions that leave a zero origin balance, regardless of the prior balance."""
    return features.withColumn(
        "flag_origin_emptied",
        indicator(F.expr("origin_balance_after = 0 AND amount > 0")),
    )


def flag_large_amount(
    features: DataFrame, large_amount: float = DEFAULT_SCREEN.large_amount
) -> DataFrame:
    """Flag amounts at or above ``large_amount``."""
    return features.withColumn(
        "flag_large_amount", indicator(F.col("amount") >= large_amount)
    )


def risk_score(flagged: DataFrame) -> DataFrame:
    """Add the number of triggered rules. Null inputs do not trigger a rule, so the score is never null."""
    return flagged.withColumn("risk_score", reduce(add, map(F.col, FLAG_COLUMNS)))


def is_suspicious(
    scored: DataFrame, threshold: int = DEFAULT_SCREEN.threshold
) -> DataFrame:
    """Mark transactions whose risk score is at or above the threshold."""
    return scored.withColumn("is_suspicious", F.col("risk_score") >= threshold)


def mart_suspicious_activity(
    features: DataFrame, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Add rule flags, ``risk_score`` and ``is_suspicious`` to every feature row, without filtering."""
    return (
        features.transform(flag_zero_dest_balance)
        .transform(flag_origin_emptied)
        .transform(flag_large_amount, screen.large_amount)
        .transform(risk_score)
        .transform(is_suspicious, screen.threshold)
    )


def score_payments(
    raw: DataFrame, screen: Screen = DEFAULT_SCREEN, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the scoring mart from raw transactions in a single stage with no shuffle."""
    return mart_suspicious_activity(
        int_transactions_features(stg_transactions(raw, keep)), screen
    )
