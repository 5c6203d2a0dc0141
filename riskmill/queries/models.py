"""Queries that build the individual models of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.operators import scoring, star
from riskmill.plans.build import Warehouse
from riskmill.queries import inputs
from riskmill.queries.inputs import (
    ACCOUNT_TYPE_EXPR,
    DAY_NUMBER_EXPR,
    DECIMAL_AMOUNT_EXPR,
    TOTAL_AMOUNT_EXPR,
    WITH_LAYERS,
    rounded_sql,
)
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sinks.table import publish_table, publish_view
from riskmill.sources.dataset import raw_transactions


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: all transactions, with standardized column names and unchanged values."""
    return publish_view(inputs.staged(spark, data_dir), "stg_transactions")


STG_TRANSACTIONS_SQL = f"{WITH_LAYERS} SELECT * FROM staged"


def filter_fraud_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staged transactions to TRANSFER and CASH_OUT, the two types in which fraud occurs."""
    return scoring.filter_fraud_types(inputs.staged(spark, data_dir))


FILTER_FRAUD_TYPES_SQL = f"{WITH_LAYERS} SELECT * EXCLUDE (error_balance_orig, error_balance_dest) FROM features"


def balance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance errors for all transaction types, to check reconciliation outside the screening scope."""
    return scoring.add_balance_errors(inputs.staged(spark, data_dir))


BALANCE_ERRORS_SQL = f"""{WITH_LAYERS}
SELECT *, origin_balance_after + amount - origin_balance_before AS error_balance_orig,
          dest_balance_before + amount - dest_balance_after AS error_balance_dest
FROM staged"""


def int_transactions_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature view: in-scope transactions with their balance reconciliation errors."""
    return publish_view(inputs.features(spark, data_dir), "int_transactions_features")


INT_TRANSACTIONS_FEATURES_SQL = f"{WITH_LAYERS} SELECT * FROM features"


def mart_suspicious_activity(
    spark: SparkSession,
    data_dir: str,
    large_amount: float = DEFAULT_SCREEN.large_amount,
    threshold: int = DEFAULT_SCREEN.threshold,
) -> DataFrame:
    """Write the scoring mart: each in-scope transaction with its three rule flags, risk score and ``is_suspicious``."""
    warehouse = Warehouse(spark, make_scratch_path(spark, "star"))
    return warehouse.store_mart(
        raw_transactions(spark, data_dir), Screen(large_amount, threshold)
    )


MART_SUSPICIOUS_ACTIVITY_SQL = f"{WITH_LAYERS} SELECT * FROM scored"


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: each scored transaction with its dimension keys and measures."""
    return publish_table(
        star.fct_transactions(inputs.scored(spark, data_dir)),
        make_scratch_path(spark, "fct_transactions"),
    )


FACT_COLUMNS = """step_hour, origin_account, transaction_type, dest_account, amount, COLUMNS('^error_'), risk_score,
       COLUMNS('^flag_'), is_suspicious, is_fraud"""

FCT_TRANSACTIONS_SQL = f"{WITH_LAYERS} SELECT {FACT_COLUMNS} FROM scored"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time dimension: day number and hour of day for each distinct ``step_hour``."""
    return publish_view(star.dim_time(inputs.staged(spark, data_dir)), "dim_time")


DIM_TIME_SQL = f"""{WITH_LAYERS}
SELECT DISTINCT step_hour, {DAY_NUMBER_EXPR} AS day_number, (step_hour - 1) % 24 AS hour_of_day FROM staged"""


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the account dimension: account type, volume, fraud count and suspicious rate per sender."""
    return publish_view(
        star.dim_accounts(inputs.scored(spark, data_dir)), "dim_accounts"
    )


ACCOUNT_COLUMNS = f"""origin_account, {ACCOUNT_TYPE_EXPR} AS account_type, count(*) AS total_transactions,
       {TOTAL_AMOUNT_EXPR} AS total_amount_sent, sum(is_fraud)::BIGINT AS fraud_transactions,
       count(*) FILTER (is_suspicious) AS flagged_transactions,
       {rounded_sql("flagged_transactions", "total_transactions", 3)} AS suspicious_rate"""

DIM_ACCOUNTS_SQL = (
    f"{WITH_LAYERS} SELECT {ACCOUNT_COLUMNS} FROM scored GROUP BY origin_account"
)


def dim_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the type dimension: volume and fraud rate per transaction type."""
    return publish_view(
        star.dim_transaction_types(inputs.staged(spark, data_dir)),
        "dim_transaction_types",
    )


DIM_TRANSACTION_TYPES_SQL = f"""{WITH_LAYERS}
SELECT transaction_type, count(*) AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions,
       {rounded_sql("fraud_transactions", "total_transactions", 4)} AS fraud_rate
FROM staged GROUP BY transaction_type"""


def dim_accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension's daily SCD Type 2 history for point-in-time audits."""
    history_df = star.dim_accounts_history(inputs.scored(spark, data_dir))
    return publish_table(history_df, make_scratch_path(spark, "dim_accounts_history"))


DIM_ACCOUNTS_HISTORY_SQL = f"""{WITH_LAYERS},
dated AS (SELECT *, {DAY_NUMBER_EXPR} AS valid_from_day FROM scored WHERE origin_account IS NOT NULL AND step_hour IS NOT NULL)
SELECT DISTINCT origin_account, valid_from_day, min(valid_from_day) OVER later - 1 AS valid_to_day,
       count(*) OVER so_far AS total_transactions, count(*) FILTER (is_suspicious) OVER so_far AS flagged_transactions,
       (sum({DECIMAL_AMOUNT_EXPR}) OVER so_far)::DOUBLE AS total_amount_sent,
       {rounded_sql("flagged_transactions", "total_transactions", 3)} AS suspicious_rate
FROM dated
WINDOW so_far AS (PARTITION BY origin_account ORDER BY valid_from_day),
       later AS (PARTITION BY origin_account ORDER BY valid_from_day RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""
