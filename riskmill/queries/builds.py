"""Full builds of the star schema and their validation checks."""

import uuid
from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskmill.domain import Screen
from riskmill.operators.grids import create_report_df
from riskmill.operators.profiling import diff_rows
from riskmill.operators.reports import summarize_scores
from riskmill.plans.build import (
    Star,
    Warehouse,
    build_and_check,
    build_fact_and_dimensions,
    iter_build_steps,
    compute_control_totals,
)
from riskmill.plans.catalog import register_star
from riskmill.plans.extracts import inspect_star
from riskmill.plans.incremental import store_fact
from riskmill.queries.inputs import TOTAL_AMOUNT_EXPR, WITH_LAYERS, rounded_sql
from riskmill.queries.models import FCT_TRANSACTIONS_SQL
from riskmill.queries.quality import (
    INVALID_LABEL_PREDICATE,
    INVALID_TYPE_PREDICATE,
    INVALID_ROW_PREDICATE,
)
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import get_raw_path, raw_transactions


def build_and_test_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models from the raw table and return the results of the eight data tests."""
    return build_and_check(
        spark, get_raw_path(data_dir), make_scratch_path(spark, "star")
    )


BUILD_AND_TEST_STAR_SQL = f"""{WITH_LAYERS},
staging(column_name, test, failures) AS (
              SELECT 'amount', 'not_null', count(*) - count(amount) FROM staged
    UNION ALL SELECT 'transaction_type', 'not_null', count(*) - count(transaction_type) FROM staged
    UNION ALL SELECT 'origin_account', 'not_null', count(*) - count(origin_account) FROM staged
    UNION ALL SELECT 'transaction_type', 'accepted_values', count(*) FROM staged WHERE {INVALID_TYPE_PREDICATE}
    UNION ALL SELECT 'is_fraud', 'accepted_values', count(*) FROM staged WHERE {INVALID_LABEL_PREDICATE}),
orphans(column_name, failures) AS (
              SELECT 'transaction_type', count(transaction_type) FROM scored ANTI JOIN staged USING (transaction_type)
    UNION ALL SELECT 'origin_account', count(origin_account) FROM scored ANTI JOIN features USING (origin_account)
    UNION ALL SELECT 'step_hour', count(step_hour) FROM scored ANTI JOIN staged USING (step_hour))
SELECT 'stg_transactions' AS model, *, failures = 0 AS passed FROM staging
UNION ALL SELECT 'fct_transactions', column_name, 'relationships', failures, failures = 0 FROM orphans"""


def build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, quarantining invalid rows so all tests pass, and return row counts per dataset."""
    return Warehouse(spark, make_scratch_path(spark, "star")).build_with_quarantine(
        raw_transactions(spark, data_dir)
    )


BUILD_WITH_QUARANTINE_SQL = f"""{WITH_LAYERS},
sound AS (SELECT * FROM staged WHERE NOT {INVALID_ROW_PREDICATE}),
in_scope AS (SELECT * FROM features WHERE NOT {INVALID_ROW_PREDICATE})
          SELECT 'quarantine' AS dataset, count(*) AS row_count FROM staged WHERE {INVALID_ROW_PREDICATE}
UNION ALL SELECT 'stg_transactions', count(*) FROM sound
UNION ALL SELECT unnest(['int_transactions_features', 'mart_suspicious_activity', 'fct_transactions']), count(*)
          FROM in_scope
UNION ALL SELECT 'dim_accounts', count(DISTINCT origin_account) FROM in_scope
UNION ALL SELECT 'dim_time', count(*) FROM (SELECT DISTINCT step_hour FROM sound)
UNION ALL SELECT 'dim_transaction_types', count(DISTINCT transaction_type) FROM sound"""


def build_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after the mart is written, resume it, and summarize the resulting fact table.

    The resumed run relies only on the state persisted in the target directory.
    """
    source = get_raw_path(data_dir)
    target = make_scratch_path(spark, "star")
    next(iter_build_steps(spark, source, target))
    build_and_check(spark, source, target, resume=True)
    return summarize_scores(Warehouse(spark, target).fact.read())


BUILD_RESUME_AFTER_STOP_SQL = f"""{WITH_LAYERS}
SELECT transaction_type, risk_score, count(*) AS txns, count(*) FILTER (is_suspicious) AS flagged,
       sum(is_fraud)::BIGINT AS frauds, {TOTAL_AMOUNT_EXPR} AS total_amount
FROM scored GROUP BY ALL"""


def publish_star_by_name(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (3, 2)
) -> DataFrame:
    """Publish one build per threshold under the same catalog names, and count its rows from a new session."""
    warehouse = Warehouse(spark, make_scratch_path(spark, "star"))
    database = f"star_{uuid.uuid4().hex}"
    results = []
    for threshold in thresholds:
        warehouse.build(raw_transactions(spark, data_dir), Screen(threshold=threshold))
        register_star(warehouse, get_raw_path(data_dir), database)
        results += [
            (threshold, *row)
            for row in _count_registered_model_rows(
                spark.newSession(), database
            ).collect()
        ]
    return create_report_df(
        spark,
        results,
        "threshold long, model string, kind string, row_count long, flagged long",
    )


def _count_registered_model_rows(spark: SparkSession, database: str) -> DataFrame:
    flagged_exprs = {
        "is_suspicious": "count_if(is_suspicious)",
        "flagged_transactions": "nvl(sum(flagged_transactions), 0)",
    }

    def count_model_rows(model: str) -> DataFrame:
        df = spark.table(f"{database}.{model}")
        table_type = (
            "view"
            if spark.catalog.getTable(f"{database}.{model}").tableType == "VIEW"
            else "table"
        )
        flagged_expr = next(
            (expr for column, expr in flagged_exprs.items() if column in df.columns),
            "NULL",
        )
        return df.selectExpr(f"'{model}'", f"'{table_type}'", "count(*)", flagged_expr)

    return reduce(
        DataFrame.union, [count_model_rows(model.name) for model in fields(Star)]
    )


PUBLISH_STAR_BY_NAME_SQL = f"""{WITH_LAYERS},
models(model, kind, row_count, has_flags) AS (
              SELECT 'stg_transactions', 'view', count(*), false FROM staged
    UNION ALL SELECT 'int_transactions_features', 'view', count(*), false FROM features
    UNION ALL SELECT unnest(['mart_suspicious_activity', 'fct_transactions']), 'table', count(*), true FROM features
    UNION ALL SELECT 'dim_accounts', 'view', count(DISTINCT [origin_account]), true FROM features
    UNION ALL SELECT 'dim_time', 'view', count(DISTINCT [step_hour]), false FROM staged
    UNION ALL SELECT 'dim_transaction_types', 'view', count(DISTINCT [transaction_type]), false FROM staged)
SELECT threshold, model, kind, row_count,
       if(has_flags, (SELECT count(*) FROM scored WHERE risk_score >= threshold), NULL) AS flagged
FROM models, range(2, 4) AS builds(threshold)"""


def verify_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, write a report on each dimension, and join the fact table to the type dimension."""
    target = make_scratch_path(spark, "star")
    return inspect_star(
        build_fact_and_dimensions(raw_transactions(spark, data_dir), target),
        f"{target}/inspections",
    )


VERIFY_STAR_SQL = f"""{WITH_LAYERS}
SELECT transaction_type, {rounded_sql("sum(is_fraud)", "count(*)", 4)} AS fraud_rate, count(*) AS txns
FROM scored GROUP BY transaction_type"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and compute control totals per layer, to reconcile reports with the raw data."""
    raw = raw_transactions(spark, data_dir)
    return compute_control_totals(
        raw, Warehouse(spark, make_scratch_path(spark, "star")).build(raw)
    )


LAYER_RECONCILIATION_SQL = f"""{WITH_LAYERS},
totals(layer, txns, frauds, money) AS (
    SELECT unnest(['raw_transactions', 'stg_transactions', 'dim_transaction_types']), count(*), sum(is_fraud), {TOTAL_AMOUNT_EXPR}
    FROM staged
    UNION ALL
    SELECT unnest(['int_transactions_features', 'mart_suspicious_activity', 'fct_transactions', 'dim_accounts']),
           count(*), sum(is_fraud), {TOTAL_AMOUNT_EXPR}
    FROM features)
SELECT layer, txns, frauds::BIGINT AS frauds, if(layer = 'dim_transaction_types', NULL, money) AS total_amount,
       (SELECT count(*) FROM staged) - txns AS out_of_scope
FROM totals"""


def compare_builds(
    spark: SparkSession, data_dir: str, large_amount: float = 250_000
) -> DataFrame:
    """Write the fact table with the default and the given large-amount limit, and return the rows that differ."""
    raw = raw_transactions(spark, data_dir)
    target = make_scratch_path(spark, "fct_transactions")
    baseline = store_fact(raw, target).read()
    return diff_rows(baseline, store_fact(raw, target, Screen(large_amount)).read())


COMPARE_BUILDS_SQL = f"""
WITH affected AS (SELECT *, count(*) AS copies FROM ({FCT_TRANSACTIONS_SQL})
                  WHERE amount >= 200000 AND amount < 250000 GROUP BY ALL)
SELECT * RENAME (copies AS copies_before), 0::BIGINT AS copies_after FROM affected
UNION ALL
SELECT * REPLACE (0 AS flag_large_amount, risk_score - 1 AS risk_score, risk_score > 2 AS is_suspicious, 0 AS copies),
       copies
FROM affected"""
