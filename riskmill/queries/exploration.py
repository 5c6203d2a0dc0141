"""Exploratory queries on the raw table: scans, storage layouts, sampling and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.operators import profiling, scoring
from riskmill.operators.sampling import LEGITIMATE_FRACTION
from riskmill.plans.landing import store_sample
from riskmill.queries.inputs import rounded_sql
from riskmill.sinks.clustered import read_cluster, write_clustered
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import raw_transactions


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw table using the declared schema."""
    return raw_transactions(spark, data_dir)


SCAN_TRANSACTIONS_SQL = "SELECT * FROM raw_transactions"


def scan_type_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the type and amount of every payment, pruning the other nine columns."""
    return profiling.scan_columns(raw_transactions(spark, data_dir), ["type", "amount"])


SCAN_TYPE_AND_AMOUNT_SQL = "SELECT type, amount FROM raw_transactions"


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud count used to verify a load."""
    return profiling.load_totals(raw_transactions(spark, data_dir))


LOAD_TOTALS_SQL = (
    "SELECT count(*) AS row_count, sum(isFraud)::BIGINT AS frauds FROM raw_transactions"
)


def sample_keeping_all_fraud(
    spark: SparkSession,
    data_dir: str,
    fraction: float = LEGITIMATE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Write a sample with all fraud rows and a reproducible random fraction of the other payments."""
    return store_sample(
        raw_transactions(spark, data_dir),
        make_scratch_path(spark, "sample"),
        fraction,
        seed,
    )


def count_of_type(
    spark: SparkSession, data_dir: str, type: str = "TRANSFER"
) -> DataFrame:
    """Count payments of one type, with the filter pushed down to the scan."""
    return profiling.count_payments_of_type(raw_transactions(spark, data_dir), type)


COUNT_OF_TYPE_SQL = (
    "SELECT count(*) FILTER (type = 'TRANSFER') AS txns FROM raw_transactions"
)


def cluster_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw table clustered by type, and compute the same counts on both layouts."""

    def count_layout_rows(
        layout: str, df: DataFrame, transfer_source: DataFrame
    ) -> DataFrame:
        totals = df.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("type")).alias("null_types"),
        )
        transfer_count = profiling.count_payments_of_type(
            transfer_source, "TRANSFER"
        ).scalar()
        return totals.select(
            F.lit(layout).alias("layout"),
            "row_count",
            transfer_count.alias("txns"),
            "null_types",
        )

    raw = raw_transactions(spark, data_dir)
    target = make_scratch_path(spark, "clustered")
    clustered = write_clustered(raw, target, by="type")
    return count_layout_rows("plain", raw, raw).unionByName(
        count_layout_rows(
            "clustered", clustered, read_cluster(spark, target, "TRANSFER")
        )
    )


CLUSTER_BY_TYPE_SQL = """
SELECT unnest(['plain', 'clustered']) AS layout, count(*) AS row_count, count(*) FILTER (type = 'TRANSFER') AS txns,
       count(*) - count(type) AS null_types
FROM raw_transactions"""


def fraud_pct_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud percentage per payment type, to show which types contain any fraud."""
    return profiling.fraud_pct_by_type(raw_transactions(spark, data_dir))


FRAUD_PCT_BY_TYPE_SQL = f"""
SELECT type, count(*) AS txns, sum(isFraud)::BIGINT AS frauds, {rounded_sql("100 * frauds", "txns", 3)} AS fraud_pct
FROM raw_transactions GROUP BY type"""


def raw_balance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TRANSFER and CASH_OUT payments with their balance errors, keeping the raw column names."""
    return scoring.compute_raw_balance_errors(raw_transactions(spark, data_dir))


RAW_BALANCE_ERRORS_SQL = """
SELECT *, newbalanceOrig + amount - oldbalanceOrg AS error_balance_orig,
          oldbalanceDest + amount - newbalanceDest AS error_balance_dest
FROM raw_transactions WHERE type IN ('TRANSFER', 'CASH_OUT')"""


def largest_txn_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest payments, counting only each sender's largest."""
    return profiling.largest_txn_per_account(raw_transactions(spark, data_dir))


LARGEST_TXN_PER_ACCOUNT_SQL = """
SELECT * FROM (SELECT DISTINCT ON (nameOrig) nameOrig, type, amount FROM raw_transactions
               ORDER BY nameOrig, amount DESC NULLS LAST, type NULLS FIRST)
ORDER BY amount DESC NULLS LAST, nameOrig NULLS FIRST LIMIT 20"""


def running_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each sender's payments in chronological order."""
    return profiling.running_txn_count(raw_transactions(spark, data_dir))


RUNNING_TXN_COUNT_SQL = """
SELECT nameOrig, step, amount,
       row_number() OVER (PARTITION BY nameOrig ORDER BY step NULLS FIRST, amount NULLS FIRST) AS txn_number
FROM raw_transactions"""


def repeat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 repeat senders by payment count, to show whether any senders recur."""
    return profiling.find_top_repeat_senders(raw_transactions(spark, data_dir))


REPEAT_ACCOUNTS_SQL = """
SELECT nameOrig, count(*) AS n FROM raw_transactions GROUP BY ALL HAVING n > 1
ORDER BY n DESC, nameOrig NULLS FIRST LIMIT 10"""


def structuring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with at least two transfers at or just under the reporting threshold."""
    return profiling.find_structuring_accounts(raw_transactions(spark, data_dir))


STRUCTURING_ACCOUNTS_SQL = """
SELECT nameOrig, count(*) FILTER (type = 'TRANSFER' AND amount BETWEEN 9000 AND 10000) AS sub_threshold_transfers
FROM raw_transactions GROUP BY ALL HAVING sub_threshold_transfers >= 2"""
