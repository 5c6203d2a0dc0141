"""Dashboard tiles and other reports on the star schema."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import reports, star
from riskmill.plans import extracts
from riskmill.plans.build import build_fact_and_dimensions
from riskmill.queries import inputs
from riskmill.queries.builds import VERIFY_STAR_SQL
from riskmill.queries.inputs import (
    ACCOUNT_TYPE_EXPR,
    DAY_NUMBER_EXPR,
    TOTAL_AMOUNT_EXPR,
    WITH_LAYERS,
)
from riskmill.queries.models import (
    DIM_ACCOUNTS_SQL,
    DIM_TIME_SQL,
    DIM_TRANSACTION_TYPES_SQL,
)
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import raw_transactions

_VOLUME_MEASURES = "count(*) AS txns, sum(is_fraud)::BIGINT AS frauds"
_ACTIVITY_MEASURES = f"{_VOLUME_MEASURES}, count(*) FILTER (is_suspicious) AS flagged"


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and refresh all five tiles from the same version, so their metrics are consistent."""
    target = make_scratch_path(spark, "star")
    models = build_fact_and_dimensions(raw_transactions(spark, data_dir), target)
    tiles = extracts.refresh_dashboard(models.fct_transactions, f"{target}/dashboard")
    return tiles.select("tile", "label", *reports.ACTIVITY_COLUMNS)


REFRESH_DASHBOARD_SQL = f"""{WITH_LAYERS}
          SELECT 'scorecards' AS tile, 'all' AS label, {_ACTIVITY_MEASURES} FROM scored
UNION ALL SELECT 'by_type', transaction_type, {_ACTIVITY_MEASURES} FROM scored GROUP BY 2
UNION ALL SELECT 'by_hour', step_hour::VARCHAR, {_ACTIVITY_MEASURES} FROM scored GROUP BY 2
UNION ALL SELECT 'by_hour_of_day', ((step_hour - 1) % 24)::VARCHAR, {_ACTIVITY_MEASURES} FROM scored
          WHERE step_hour IS NOT NULL GROUP BY 2
UNION ALL (SELECT 'top_accounts', origin_account, {_ACTIVITY_MEASURES} FROM scored GROUP BY 2
           ORDER BY flagged DESC, {TOTAL_AMOUNT_EXPR} DESC NULLS LAST, origin_account NULLS FIRST LIMIT 25)"""


def dashboard_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total counts of scored, fraudulent and suspicious payments."""
    return reports.scorecards(inputs.scored(spark, data_dir))


DASHBOARD_SCORECARDS_SQL = f"""{WITH_LAYERS}
SELECT count(*) AS total_transactions, sum(is_fraud)::BIGINT AS total_fraud,
       sum(is_suspicious::INT)::BIGINT AS total_flagged
FROM scored"""


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fraud count and fraud rate for each scored payment type."""
    return reports.compute_fraud_rate_by_type(inputs.scored(spark, data_dir))


FRAUD_RATE_BY_TYPE_SQL = f"""{WITH_LAYERS}
SELECT transaction_type, {_VOLUME_MEASURES}, frauds / count(is_fraud) AS fraud_rate FROM scored GROUP BY transaction_type"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and fraudulent payments per elapsed hour."""
    return reports.hourly_activity(inputs.scored(spark, data_dir))


HOURLY_ACTIVITY_SQL = (
    f"{WITH_LAYERS} SELECT step_hour, {_VOLUME_MEASURES} FROM scored GROUP BY ALL"
)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and fraudulent payments by hour of day."""
    return reports.build_hour_of_day_profile(
        inputs.scored(spark, data_dir), star.dim_time(inputs.staged(spark, data_dir))
    )


HOUR_OF_DAY_PROFILE_SQL = f"""{WITH_LAYERS}
SELECT (step_hour - 1) % 24 AS hour_of_day, {_VOLUME_MEASURES} FROM scored WHERE step_hour IS NOT NULL GROUP BY ALL"""


def top_accounts_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 senders with the most suspicious payments."""
    return reports.report_top_accounts_by_flags(
        star.dim_accounts(inputs.scored(spark, data_dir))
    )


TOP_ACCOUNTS_BY_FLAGS_SQL = f"""
SELECT * EXCLUDE (fraud_transactions) FROM ({DIM_ACCOUNTS_SQL})
ORDER BY flagged_transactions DESC, total_amount_sent DESC NULLS LAST, origin_account NULLS FIRST LIMIT 25"""


def top_accounts_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 senders with the highest rate of suspicious payments."""
    return reports.top_accounts_by_rate(
        star.dim_accounts(inputs.scored(spark, data_dir))
    )


TOP_ACCOUNTS_BY_RATE_SQL = f"""
SELECT * FROM ({DIM_ACCOUNTS_SQL})
ORDER BY suspicious_rate DESC, total_transactions DESC, origin_account NULLS FIRST LIMIT 20"""


def first_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 earliest rows of the time dimension."""
    return reports.first_time_steps(star.dim_time(inputs.staged(spark, data_dir)))


FIRST_TIME_STEPS_SQL = (
    f"SELECT * FROM ({DIM_TIME_SQL}) ORDER BY step_hour NULLS FIRST LIMIT 30"
)


def types_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type dimension sorted by descending fraud rate."""
    return reports.types_by_fraud_rate(
        star.dim_transaction_types(inputs.staged(spark, data_dir))
    )


TYPES_BY_FRAUD_RATE_SQL = f"""
SELECT * FROM ({DIM_TRANSACTION_TYPES_SQL}) ORDER BY fraud_rate DESC NULLS LAST, transaction_type NULLS FIRST"""


def type_volume_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fact row counts per type to the type dimension's fraud rate, without materializing either table."""
    type_dim = star.dim_transaction_types(inputs.staged(spark, data_dir))
    return reports.compute_type_volume_with_rate(
        inputs.scored(spark, data_dir), type_dim
    )


TYPE_VOLUME_WITH_RATE_SQL = (
    f"SELECT * FROM ({VERIFY_STAR_SQL}) ORDER BY txns DESC, transaction_type"
)


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals over day, payment type and account type, for drill-down."""
    return star.build_star_cube(inputs.scored(spark, data_dir))


STAR_CUBE_SQL = f"""{WITH_LAYERS},
described AS (SELECT *, {DAY_NUMBER_EXPR} AS day_number, {ACCOUNT_TYPE_EXPR} AS account_type FROM scored
              WHERE step_hour IS NOT NULL AND origin_account IS NOT NULL)
SELECT day_number, transaction_type, account_type, count(*) AS txns, count(*) FILTER (is_suspicious) AS flagged,
       count(DISTINCT origin_account) AS senders, sum(is_fraud)::BIGINT AS frauds, {TOTAL_AMOUNT_EXPR} AS total_amount
FROM described GROUP BY CUBE (day_number, transaction_type, account_type) HAVING txns > 0"""
