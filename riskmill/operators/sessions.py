"""Web sessions, each of which holds its hits as an array of nested records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.operators.skew import LANE, get_shuffle_partitions


def explode_hits(sessions: DataFrame, array: str = "hits") -> DataFrame:
    """One row per element of the array, in ``hit``. A session without hits has no row."""
    return sessions.withColumn("hit", F.explode(array)).drop(array)


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """A flat table of all hits, each with its session and day."""
    fields = {
        "hit_number": "hitNumber",
        "hit_type": "type",
        "page_path": "page.pagePath",
    }
    return _explode_hit_fields(sessions, ["session_id", "shard_day"], fields)


def extract_page_views(sessions: DataFrame, *keep: str) -> DataFrame:
    """One row per viewed ``page``, after the session columns named in ``keep``."""
    hits = _explode_hit_fields(
        sessions, keep, {"hit_type": "type", "page": "page.pagePath"}
    )
    return hits.filter("hit_type = 'PAGE'").drop("hit_type")


def count_sessions_per_shard(shards: DataFrame) -> DataFrame:
    """The number of sessions in each day's shard, in day order."""
    return shards.groupBy("day").agg(F.count("*").alias("sessions")).orderBy("day")


def get_top_pages(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """The most viewed pages."""
    views = extract_page_views(sessions).groupBy("page").agg(F.count("*").alias("hits"))
    return views.orderBy(F.desc("hits"), "page").limit(limit)


def aggregate_daily_page_traffic(sessions: DataFrame) -> DataFrame:
    """Views, distinct sessions and distinct visitors of every page on every day, and its share of the day.

    The distinct counts are shuffled by session and by visitor, which spreads a popular page. The day
    totals are joined on in lanes, because a window or a plain join would put all pages of a day into one task.
    """
    views = extract_page_views(sessions, "shard_day AS day", "session_id", "visitor_id")
    day_totals = views.groupBy("day").agg(F.count("*").alias("day_hits"))
    lanes = get_shuffle_partitions(sessions)
    return (
        views.groupBy("day", "page")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .withColumn(LANE, F.pmod(F.hash("page"), F.lit(lanes)))
        .join(
            day_totals.withColumn(
                LANE, F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
            ),
            ["day", LANE],
        )
        .selectExpr(
            "day",
            "page",
            "hits",
            "sessions",
            "visitors",
            "hits / day_hits AS day_share",
        )
    )


def _explode_hit_fields(
    sessions: DataFrame, keep: Sequence[str], fields: dict[str, str]
) -> DataFrame:
    """Exploding whole hits would read all their fields. Zipping the needed ones first reads only those."""
    zipped = F.arrays_zip(
        *[F.col(f"hits.{field}").alias(name) for name, field in fields.items()]
    )
    return explode_hits(sessions.withColumn("hits", zipped)).selectExpr(*keep, "hit.*")
