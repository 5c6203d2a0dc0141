"""Shared query inputs, as Spark DataFrames and equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import scoring
from riskmill.plans.incremental import score_feed
from riskmill.sources.dataset import raw_transactions, transaction_feed


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with standardized column names."""
    return scoring.stg_transactions(raw_transactions(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in scope for scoring, with balance error features."""
    return scoring.int_transactions_features(staged(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring mart without materializing it, so each report benefits from column pruning."""
    return scoring.mart_suspicious_activity(features(spark, data_dir))


def read_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring mart for the deduplicated feed messages."""
    return score_feed(transaction_feed(spark, data_dir))


def _build_layer_ctes(prefix: str, source: str) -> str:
    return f"""
{prefix}staged AS (
    SELECT * RENAME (
        step AS step_hour, type AS transaction_type, isFraud AS is_fraud, isFlaggedFraud AS is_flagged_fraud,
        nameOrig AS origin_account, oldbalanceOrg AS origin_balance_before, newbalanceOrig AS origin_balance_after,
        nameDest AS dest_account, oldbalanceDest AS dest_balance_before, newbalanceDest AS dest_balance_after)
    FROM {source}),
{prefix}features AS (
    SELECT *, origin_balance_after + amount - origin_balance_before AS error_balance_orig,
              dest_balance_before + amount - dest_balance_after AS error_balance_dest
    FROM {prefix}staged WHERE transaction_type IN ('TRANSFER', 'CASH_OUT')),
{prefix}scored AS (
    SELECT *, ((dest_balance_before = 0 AND dest_balance_after = 0) IS TRUE)::BIGINT AS flag_zero_dest_balance,
              ((origin_balance_after = 0 AND amount > 0) IS TRUE)::BIGINT AS flag_origin_emptied,
              ((amount >= 200000) IS TRUE)::BIGINT AS flag_large_amount,
              flag_zero_dest_balance + flag_origin_emptied + flag_large_amount AS risk_score,
              risk_score >= 2 AS is_suspicious
    FROM {prefix}features)"""


# WITH clause defining the staged, features and scored CTEs over the raw table, and their
# feed_-prefixed equivalents over the deduplicated feed.
WITH_LAYERS = f"""WITH RECURSIVE {_build_layer_ctes("", "raw_transactions")},
{_build_layer_ctes("feed_", "(SELECT DISTINCT * FROM transaction_feed)")}"""

DAY_NUMBER_EXPR = "((step_hour - 1) // 24 + 1)"
DECIMAL_AMOUNT_EXPR = "amount::DECIMAL(38, 4)"
TOTAL_AMOUNT_EXPR = f"sum({DECIMAL_AMOUNT_EXPR})::DOUBLE"
ACCOUNT_TYPE_EXPR = "CASE left(origin_account, 1) WHEN 'C' THEN 'customer' WHEN 'M' THEN 'merchant' ELSE 'unknown' END"


def rounded_sql(dividend: str, divisor: str, decimal_places: int) -> str:
    """Build a SQL expression for an exact quotient, rounded half away from zero."""
    scale = 10**decimal_places
    return f"(sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})))::BIGINT / {scale}"
