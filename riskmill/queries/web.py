"""Web traffic queries over the daily exports of nested session data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.operators import sessions
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import web_sessions
from riskmill.sources.shards import scan_shards, write_shards

_HITS_SUBQUERY = (
    "(SELECT session_id, shard_day, visitor_id, unnest(hits) AS hit FROM web_sessions)"
)


def sessions_per_shard(
    spark: SparkSession,
    data_dir: str,
    start_day: str = "20170801",
    end_day: str = "20170807",
) -> DataFrame:
    """Write sessions as daily shards and count them per day, scanning only the shards in the date range."""
    prefix = write_shards(
        web_sessions(spark, data_dir), make_scratch_path(spark, "session_shards")
    )
    return sessions.count_sessions_per_shard(
        scan_shards(spark, prefix, start_day, end_day)
    )


SESSIONS_PER_SHARD_SQL = """
SELECT shard_day AS day, count(*) AS sessions FROM web_sessions GROUP BY ALL
HAVING day BETWEEN '20170801' AND '20170807'"""


def flatten_session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten sessions into one row per hit."""
    return sessions.flatten_hits(web_sessions(spark, data_dir))


FLATTEN_SESSION_HITS_SQL = f"""
SELECT session_id, shard_day, hit.hitNumber AS hit_number, hit.type AS hit_type, hit.page.pagePath AS page_path
FROM {_HITS_SUBQUERY}"""


def top_pages(spark: SparkSession, data_dir: str, day: str = "20170801") -> DataFrame:
    """Return the 20 most viewed pages for the given day."""
    return sessions.get_top_pages(
        web_sessions(spark, data_dir).filter(F.col("shard_day") == day)
    )


TOP_PAGES_SQL = f"""
SELECT hit.page.pagePath AS page, count(*) AS hits FROM {_HITS_SUBQUERY} WHERE shard_day = '20170801' AND hit.type = 'PAGE'
GROUP BY ALL ORDER BY hits DESC, page NULLS FIRST LIMIT 20"""


def daily_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, sessions and visitors per page and day."""
    return sessions.aggregate_daily_page_traffic(web_sessions(spark, data_dir))


DAILY_PAGE_TRAFFIC_SQL = f"""
SELECT shard_day AS day, hit.page.pagePath AS page, count(*) AS hits, count(DISTINCT session_id) AS sessions,
       count(DISTINCT visitor_id) AS visitors, count(*) / sum(count(*)) OVER (PARTITION BY shard_day) AS day_share
FROM {_HITS_SUBQUERY} WHERE hit.type = 'PAGE' GROUP BY 1, 2"""
