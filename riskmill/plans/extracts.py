"""Materialized extracts for analysts: dashboard data, build inspection reports, alert queues and evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.functions import hour_of_day
from riskmill.operators import reports, star
from riskmill.operators.quality import DataQualityError
from riskmill.operators.triage import find_alert_evidence, build_triage_queue
from riskmill.plans.build import Star
from riskmill.sinks.bucketed import BucketedTable
from riskmill.sinks.table import Table, publish_table

# Maps account dimension columns to the column names shared by all tiles.
_ACCOUNT_COLUMNS = {
    "origin_account": "label",
    "total_transactions": "txns",
    "fraud_transactions": "frauds",
    "flagged_transactions": "flagged",
}


def dashboard_tiles(fact: DataFrame) -> DataFrame:
    """Return the rows for all five tiles: ``tile``, ``label``, the shared measures and tile-specific metrics.

    Four tiles share one aggregation of the fact table by hour and type. The fifth aggregates it by sender.
    """
    activity = reports.activity(
        fact,
        "step_hour",
        "transaction_type",
        F.col("is_fraud").isNotNull().alias("labelled"),
    )
    tile_labels = {
        "scorecards": F.lit("all"),
        "by_type": F.col("transaction_type"),
        "by_hour": F.col("step_hour"),
        "by_hour_of_day": hour_of_day("step_hour"),
    }
    label_cols = [
        label.cast("string").alias(tile) for tile, label in tile_labels.items()
    ]
    unpivoted = activity.unpivot(
        [*reports.ACTIVITY_COLUMNS, "labelled"], label_cols, "tile", "label"
    )
    # Ensure a scorecards row exists even when the fact table is empty.
    default_row = fact.sparkSession.sql(
        "SELECT 'scorecards' AS tile, 'all' AS label, 0L AS txns, 0L AS flagged"
    )
    fraud_rate_sql = "if(tile = 'by_type', try_divide(sum(frauds), sum(if(labelled, txns, 0))), NULL) AS fraud_rate"
    totals = (
        unpivoted.filter("tile != 'by_hour_of_day' OR label IS NOT NULL")
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("tile", "label")
        .agg(
            *[F.sum(measure).alias(measure) for measure in reports.ACTIVITY_COLUMNS],
            F.expr(fraud_rate_sql),
        )
    )
    top_accounts = reports.get_most_flagged_accounts(
        star.dim_accounts(fact)
    ).withColumnsRenamed(_ACCOUNT_COLUMNS)
    return totals.unionByName(
        top_accounts.withColumn("tile", F.lit("top_accounts")), allowMissingColumns=True
    )


def refresh_dashboard(fact: DataFrame, target: str) -> DataFrame:
    """Write one partition per tile from a single fact table version, replacing all five atomically.

    Nothing is published unless the ``by_type`` and ``by_hour`` tiles reconcile with the scorecards.
    """
    return Table(fact.sparkSession, target, partition_by=["tile"]).replace(
        dashboard_tiles(fact), audit=check_tiles
    )


def check_tiles(tiles: DataFrame) -> None:
    """Raise ``DataQualityError`` unless each tile covering the whole fact table matches the scorecard totals."""
    sums = tiles.groupBy("tile").agg(
        *[F.coalesce(F.sum(measure), F.lit(0)) for measure in reports.ACTIVITY_COLUMNS]
    )
    totals = {tile: measures for tile, *measures in sums.collect()}
    for tile in ("by_type", "by_hour"):
        actual = totals.get(tile, [0] * len(reports.ACTIVITY_COLUMNS))
        if actual != totals["scorecards"]:
            raise DataQualityError(
                f"{tile} adds up to {actual}, but the scorecards show {totals['scorecards']}"
            )


def inspect_star(star_schema: Star, target: str) -> DataFrame:
    """Publish a summary report for each dimension, and return the fact table joined back to the type dimension."""
    dimension_reports = {
        "first_time_steps": reports.first_time_steps(star_schema.dim_time),
        "top_accounts_by_rate": reports.top_accounts_by_rate(star_schema.dim_accounts),
        "types_by_fraud_rate": reports.types_by_fraud_rate(
            star_schema.dim_transaction_types
        ),
    }
    published = {
        name: publish_table(report, f"{target}/{name}")
        for name, report in dimension_reports.items()
    }
    return reports.compute_type_volume_with_rate(
        star_schema.fct_transactions, published["types_by_fraud_rate"]
    )


def publish_triage_queues(scored: DataFrame, target: str) -> DataFrame:
    """Publish the alert queues, partitioned by route and day.

    The rebalance hint splits large partitions across multiple files and avoids small files in low-volume ones.
    """
    partition_cols = ["route", "day_number"]
    alerts = (
        build_triage_queue(scored)
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, "priority")
    )
    return publish_table(alerts, target, partition_by=partition_cols)


def export_alert_evidence(
    staged: DataFrame, target: str, screen: Screen = DEFAULT_SCREEN
) -> BucketedTable:
    """Export the transactions around each alert, bucketed by account for fast lookups. Overwrites any prior export."""
    return BucketedTable.write(find_alert_evidence(staged, screen), target, "account")
