"""Register the seven models in the catalog, so dashboards and SQL users in other sessions can query them.

The mart and the fact table become external tables over the directories of the last completed build or load. The
other models become views. The catalog stores views as SQL text, so their logic is duplicated here in SQL, and a
test checks that it matches the DataFrame operators.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskmill.domain import FRAUD_TYPES, TRANSACTION_TYPES
from riskmill.functions import HOURS_PER_DAY
from riskmill.functions.accounts import ACCOUNT_KINDS
from riskmill.functions.money import money_sum_sql
from riskmill.operators.scoring import BALANCE_ERROR_SQL, STAGING_COLUMN_MAP
from riskmill.plans.build import QUARANTINE, Warehouse
from riskmill.sinks.files import HadoopPath
from riskmill.sinks.table import Table, Version
from riskmill.sources.schemas import RAW_TRANSACTIONS

CATALOG_FORMATS = ("parquet", "orc", "table", "landed")

_VALID_STAGING_PREDICATE = f"""amount IS NOT NULL AND nameOrig IS NOT NULL AND type IN {TRANSACTION_TYPES!r}
                      AND coalesce(isFraud IN (0, 1), true)"""


def register_star(
    warehouse: Warehouse, source: str, database: str, format: str = "parquet"
) -> None:
    """Register the published star schema, built from ``source``, as tables and views in ``database``.

    Call this after every build or load. It writes no data, so the catalog never exposes an incomplete run.
    A session that has already read a table sees the change after ``REFRESH TABLE``.
    """
    spark = warehouse.spark
    versions = warehouse.published()
    database_location = HadoopPath(spark, f"{warehouse.target}/_database").qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(database_location)}"
    )
    raw_table = _register_source(spark, f"{database}.raw_transactions", source, format)
    predicate = (
        _VALID_STAGING_PREDICATE
        if versions.fact.notes["on_defects"] == QUARANTINE
        else "true"
    )
    select_list = ", ".join(
        f"{name} AS {alias}" for name, alias in STAGING_COLUMN_MAP.items()
    )
    staging_sql = f"SELECT {select_list} FROM {raw_table} WHERE {predicate}"
    if versions.arrivals.number:
        _register_version(
            f"{database}.arrived_transactions", warehouse.arrivals, versions.arrivals
        )
        staging_sql += (
            f" UNION ALL SELECT {select_list} FROM {database}.arrived_transactions"
        )

    # Register the fact table last, so that after a load readers never see a fact row before its dimension rows.
    _register_version(
        f"{database}.mart_suspicious_activity", warehouse.mart, versions.mart
    )
    for name, query in (
        {"stg_transactions": staging_sql} | _build_derived_view_sql(database)
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    _register_version(f"{database}.fct_transactions", warehouse.fact, versions.fact)


def _build_derived_view_sql(database: str) -> dict[str, str]:
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN '{account_type}'"
        for prefix, account_type in ACCOUNT_KINDS.items()
    )
    return {
        "int_transactions_features": f"""
            SELECT *, {", ".join(BALANCE_ERROR_SQL)} FROM {database}.stg_transactions
            WHERE transaction_type IN {FRAUD_TYPES!r}""",
        "dim_time": f"""
            SELECT step_hour, (step_hour - 1) DIV {HOURS_PER_DAY} + 1 AS day_number,
                   (step_hour - 1) % {HOURS_PER_DAY} AS hour_of_day
            FROM {database}.stg_transactions GROUP BY step_hour""",
        "dim_accounts": f"""
            SELECT origin_account, CASE left(origin_account, 1) {when_clauses} ELSE 'unknown' END AS account_type,
                   count(*) AS total_transactions,
                   {money_sum_sql("amount")} AS total_amount_sent, sum(is_fraud) AS fraud_transactions,
                   count_if(is_suspicious) AS flagged_transactions,
                   {_rate_sql("count_if(is_suspicious)", 3)} AS suspicious_rate
            FROM {database}.mart_suspicious_activity GROUP BY origin_account""",
        "dim_transaction_types": f"""
            SELECT transaction_type, count(*) AS total_transactions, sum(is_fraud) AS fraud_transactions,
                   {_rate_sql("sum(is_fraud)", 4)} AS fraud_rate
            FROM {database}.stg_transactions GROUP BY transaction_type""",
    }


def _rate_sql(total: str, places: int) -> str:
    """Return SQL that divides ``total`` by the row count, rounding half away from zero using integer arithmetic."""
    return f"({total} * {2 * 10**places} + if({total} < 0, -1, 1) * count(*)) DIV (2 * count(*)) / {10**places}"


def _register_source(spark: SparkSession, name: str, source: str, format: str) -> str:
    if format not in CATALOG_FORMATS:
        raise ValueError(
            f"views can be defined over {', '.join(CATALOG_FORMATS)}, not over {format!r}"
        )
    if format == "table":
        return source
    if format == "landed":
        _register_version(name, Table(spark, source), Table(spark, source).published())
    else:
        _register_files(spark, name, RAW_TRANSACTIONS, source, format)
    return name


def _register_version(name: str, table: Table, version: Version) -> None:
    folders = ",".join(version.folders)
    pattern = folders if len(version.folders) == 1 else f"{{{folders}}}"
    _register_files(
        table.spark,
        name,
        StructType.fromJson(version.schema),
        f"{table.data_path}/{pattern}",
        "parquet",
    )


def _register_files(
    spark: SparkSession, name: str, schema: StructType, path: str, format: str
) -> None:
    location = _quote_sql_string(HadoopPath(spark, path).qualified())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING {format} LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
