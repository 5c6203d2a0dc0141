"""Completeness checks for late or missing payments, which row-level validation cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions import HOURS_PER_DAY, hour_of_day
from riskmill.sinks.scratch import ScratchSpace


def arrival_delay_distribution(messages: DataFrame) -> DataFrame:
    """Count messages by arrival delay in hours, with the cumulative share that has arrived by each delay.

    This shows how long to wait for late data before an hour is nearly complete.
    """
    by_delay = messages.dropna(subset=["step"]).groupBy(
        F.expr("arrival_hour - step AS delay_hours")
    )
    # These windows are unpartitioned, but their input has only one row per hour of delay.
    arrived, total = (
        F.sum("messages").over(window)
        for window in (Window.orderBy("delay_hours"), Window.partitionBy())
    )
    return by_delay.agg(F.count("*").alias("messages")).withColumn(
        "share_arrived", arrived / total
    )


def find_hourly_volume_anomalies(
    staged: DataFrame, factor: float = 2, deviations: float = 4
) -> DataFrame:
    """Find hours whose volume is far from the baseline for that hour of day, suggesting a duplicate or missing load.

    The baseline is the median over days that have payments, with their empty hours counted as 0. A volume
    is anomalous if it is off by ``factor`` and by more than random variation: ``deviations`` times the square root
    of the larger count. Every hour from the first payment to the last is checked, so fully missing days are detected.
    """
    spark = staged.sparkSession
    by_hour = (
        staged.filter("step_hour >= 1")
        .groupBy("step_hour")
        .agg(F.count("*").alias("txns"))
    )
    counts = ScratchSpace(spark, "hour-counts").save(
        by_hour, first=F.min("step_hour"), last=F.max("step_hour")
    )
    first_hour = counts.totals["first"] or 1
    last_hour = counts.totals["last"] or 0
    in_range = F.col("step_hour").between(first_hour, last_hour)

    def with_counts(hours: DataFrame) -> DataFrame:
        filled_counts = (
            hours.toDF("step_hour").join(counts.rows, "step_hour", "left").fillna(0)
        )
        return filled_counts.withColumn("hour_of_day", hour_of_day("step_hour"))

    active_days = counts.rows.select(
        (F.col("step_hour") - hour_of_day("step_hour")).alias("start")
    ).distinct()
    day_end = F.col("start") + (HOURS_PER_DAY - 1)
    active_day_counts = with_counts(
        active_days.select(F.explode(F.sequence("start", day_end)))
    ).filter(in_range)
    baseline = active_day_counts.groupBy("hour_of_day").agg(
        F.median("txns").alias("usual_txns")
    )
    smaller = F.least("txns", "usual_txns")
    larger = F.greatest("txns", "usual_txns")
    return (
        with_counts(spark.range(first_hour, last_hour + 1))
        .join(F.broadcast(baseline), "hour_of_day")  # at most 24 rows
        .filter(
            (larger >= smaller * factor)
            & (larger - smaller > F.sqrt(larger) * deviations)
        )
        .select("step_hour", "hour_of_day", "txns", "usual_txns")
    )
