"""Approximate aggregations for metrics that would need a full-table shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import sketches
from riskmill.queries import inputs


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day, and distinct senders over the trailing week."""
    return sketches.estimate_distinct_accounts_by_day(inputs.staged(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by type and label, to help set the large-amount limit."""
    return sketches.estimate_amount_quantiles(inputs.features(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders and receivers that account for at least 0.2% of all payments, with estimated counts."""
    return sketches.find_heavy_hitter_accounts(inputs.staged(spark, data_dir))
