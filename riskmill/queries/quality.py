"""Data quality checks and profiling reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import completeness, evaluation, parsing, profiling, quality
from riskmill.plans.build import Star
from riskmill.queries import inputs
from riskmill.queries.inputs import DAY_NUMBER_EXPR, WITH_LAYERS
from riskmill.sources.dataset import landing_lines, raw_transactions, transaction_feed
from riskmill.sources.feed import deduplicate_messages
from riskmill.sources.schemas import RAW_TRANSACTIONS

INVALID_TYPE_PREDICATE = (
    "transaction_type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')"
)
INVALID_LABEL_PREDICATE = "is_fraud NOT IN (0, 1)"
INVALID_ROW_PREDICATE = f"""
((amount IS NULL OR transaction_type IS NULL OR origin_account IS NULL OR {INVALID_TYPE_PREDICATE} OR {INVALID_LABEL_PREDICATE}) IS TRUE)"""


def _find_violations(df: DataFrame, test_cls: type) -> DataFrame:
    return quality.find_violations(
        df,
        [test for test in quality.STAGING_TESTS.values() if isinstance(test, test_cls)],
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions with a null amount, type or sender, one row per violation."""
    return _find_violations(inputs.staged(spark, data_dir), quality.NotNull)


NOT_NULL_VIOLATIONS_SQL = f"""{WITH_LAYERS}
          SELECT 'amount' AS column_name, * FROM staged WHERE amount IS NULL
UNION ALL SELECT 'transaction_type', * FROM staged WHERE transaction_type IS NULL
UNION ALL SELECT 'origin_account', * FROM staged WHERE origin_account IS NULL"""


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions with an invalid type or label, one row per violation."""
    return _find_violations(inputs.staged(spark, data_dir), quality.AcceptedValues)


ACCEPTED_VALUE_VIOLATIONS_SQL = f"""{WITH_LAYERS}
          SELECT 'transaction_type' AS column_name, * FROM staged WHERE {INVALID_TYPE_PREDICATE}
UNION ALL SELECT 'is_fraud', * FROM staged WHERE {INVALID_LABEL_PREDICATE}"""


def relationship_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in new fact rows that are missing from the dimensions built from the raw table."""
    mart_df = inputs.scored(spark, data_dir)
    dimensions = Star.around(
        raw_transactions(spark, data_dir), mart_df, fact=mart_df
    ).dimensions()
    return quality.find_orphan_keys(
        inputs.read_scored_feed(spark, data_dir), dimensions
    )


RELATIONSHIP_ORPHANS_SQL = f"""{WITH_LAYERS},
orphans(column_name, missing_value) AS (
              SELECT 'step_hour', step_hour::VARCHAR FROM feed_scored ANTI JOIN staged USING (step_hour)
    UNION ALL SELECT 'transaction_type', transaction_type FROM feed_scored ANTI JOIN staged USING (transaction_type)
    UNION ALL SELECT 'origin_account', origin_account FROM feed_scored ANTI JOIN scored USING (origin_account))
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL"""


def safe_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values, successful casts and failed casts per landing file and numeric column."""
    return parsing.conversion_report(
        parsing.classify_lines(landing_lines(spark, data_dir))
    )


def number_sql(column_name: str) -> str:
    """Build a SQL expression that parses a numeric column from a split line, yielding NULL if it is invalid."""
    text = f"trim(fields[{RAW_TRANSACTIONS.names.index(column_name) + 1}], ' ')"
    if RAW_TRANSACTIONS[column_name].dataType.typeName() == "long":
        return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"
    is_numeric_expr = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_numeric_expr} AND isfinite(TRY_CAST({text} AS DOUBLE)), TRY_CAST({text} AS DOUBLE), NULL)"


NUMBER_COLUMNS = [
    field.name for field in RAW_TRANSACTIONS if field.dataType.typeName() != "string"
]

WELL_FORMED_LINES = f"""(SELECT file_name, string_split(line_text, ',') AS fields FROM landing_lines
 WHERE len(fields) = 11 AND line_text <> '{parsing.HEADER}')"""

SAFE_CAST_REPORT_SQL = " UNION ALL ".join(f"""SELECT file_name, '{name}' AS column_name,
               count(*) FILTER (trim(fields[{RAW_TRANSACTIONS.names.index(name) + 1}], ' ') = '') AS blank,
               count({number_sql(name)}) AS converted, count(*) - blank - converted AS failed,
               max({number_sql(name)})::DOUBLE AS max_value
        FROM {WELL_FORMED_LINES} GROUP BY file_name""" for name in NUMBER_COLUMNS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of each raw column."""
    return profiling.profile_columns(raw_transactions(spark, data_dir))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count, coalesce(max(copies), 0) AS top_count,
               min(extent)::DOUBLE AS min_value, max(extent)::DOUBLE AS max_value
        FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies,
                     {name if name in NUMBER_COLUMNS else f"length({name})"} AS extent
              FROM raw_transactions)"""
    for name in RAW_TRANSACTIONS.names
)


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate rows in the raw table, which has no primary key to test for uniqueness."""
    return profiling.find_duplicate_rows(raw_transactions(spark, data_dir))


REPEATED_ROWS_AUDIT_SQL = (
    "SELECT *, count(*) AS copies FROM raw_transactions GROUP BY ALL HAVING copies > 1"
)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) in the feed's type and score distribution from the baseline used to tune the threshold."""
    return evaluation.score_drift(
        inputs.scored(spark, data_dir), inputs.read_scored_feed(spark, data_dir)
    )


FEED_DRIFT_SQL = f"""{WITH_LAYERS},
cells AS (SELECT *, unnest(range(4)) AS risk_score FROM (SELECT unnest(['TRANSFER', 'CASH_OUT']) AS transaction_type)),
base AS (SELECT transaction_type, risk_score, count(*) AS txns FROM scored GROUP BY ALL),
feed AS (SELECT transaction_type, risk_score, count(*) AS txns FROM feed_scored GROUP BY ALL),
shares AS (
    SELECT transaction_type, risk_score, coalesce(base.txns, 0) AS base_txns, coalesce(feed.txns, 0) AS feed_txns,
           (base_txns + 1) / (SELECT count(*) + 8 FROM scored) AS base_share,
           (feed_txns + 1) / (SELECT count(*) + 8 FROM feed_scored) AS feed_share
    FROM cells LEFT JOIN base USING (transaction_type, risk_score) LEFT JOIN feed USING (transaction_type, risk_score))
SELECT *, (feed_share - base_share) * ln(feed_share / base_share) AS drift, sum(drift) OVER () AS total_drift
FROM shares"""


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's arrival delay distribution, to choose the allowed lateness for hourly windows."""
    return completeness.arrival_delay_distribution(
        deduplicate_messages(transaction_feed(spark, data_dir))
    )


FEED_ARRIVAL_DELAYS_SQL = f"""{WITH_LAYERS}
SELECT DISTINCT arrival_hour - step_hour AS delay_hours, count(*) OVER (PARTITION BY delay_hours) AS messages,
       cume_dist() OVER (ORDER BY delay_hours) AS share_arrived
FROM feed_staged WHERE step_hour IS NOT NULL"""


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with anomalous volume for the time of day, which may indicate a duplicated or missing load."""
    return completeness.find_hourly_volume_anomalies(inputs.staged(spark, data_dir))


UNUSUAL_HOURS_SQL = f"""{WITH_LAYERS},
used AS (SELECT step_hour FROM staged WHERE step_hour >= 1),
span AS (SELECT unnest(range(min(step_hour), max(step_hour) + 1)) AS step_hour FROM used),
hours AS (
    SELECT step_hour, (step_hour - 1) % 24 AS hour_of_day, count(used.step_hour) AS txns,
           {DAY_NUMBER_EXPR} IN (SELECT {DAY_NUMBER_EXPR} FROM used) AS day_has_payments
    FROM span LEFT JOIN used USING (step_hour) GROUP BY step_hour)
SELECT step_hour, hour_of_day, txns,
       median(txns) FILTER (day_has_payments) OVER (PARTITION BY hour_of_day) AS usual_txns
FROM hours
QUALIFY (txns >= 2 * usual_txns AND txns - usual_txns > 4 * sqrt(txns))
     OR (usual_txns >= 2 * txns AND usual_txns - txns > 4 * sqrt(usual_txns))"""
