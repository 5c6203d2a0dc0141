"""Scored feed payments with their latest labels, updated incrementally from analyst reviews."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.operators.reviews import decided_review_struct
from riskmill.operators.skew import skew_join
from riskmill.plans.incremental import FEED_SOURCE, score_new_messages, score_feed
from riskmill.sinks.scratch import ScratchSpace
from riskmill.sinks.table import FOLD_SHARE, KeyedTable, Load, Table


class LabelStore:
    """Tables of scored messages and unmatched reviews under one target directory.

    Each message stores its latest decided review and its review count. Both aggregates (max and sum) are
    order-independent, so reviews can be merged in any order and across any number of loads.
    """

    def __init__(
        self, spark: SparkSession, target: str, fold_share: float = FOLD_SHARE
    ):
        self.messages = KeyedTable(
            spark, f"{target}/labelled_messages", _merge_label_rows, fold_share
        )
        self.unmatched = Table(spark, f"{target}/unmatched_reviews")

    def store_messages(self, feed: DataFrame, screen: Screen = DEFAULT_SCREEN) -> None:
        """Overwrite the store with the feed's scored messages, clearing all reviews."""
        if self.unmatched.exists():
            self.unmatched.replace(self.unmatched.read().limit(0))
        self.messages.replace(
            _init_review_columns(score_feed(feed, screen)), {"screen": asdict(screen)}
        )

    def add_messages(self, feed: DataFrame, through_hour: int) -> bool:
        """Load messages that arrived by ``through_hour``. Reviews merged before their message end up unmatched."""
        new_messages = score_new_messages(self.messages, feed, through_hour)
        return self.messages.merge(
            _init_review_columns(new_messages), Load(FEED_SOURCE, through_hour)
        )

    def merge_reviews(self, reviews: DataFrame, load_name: str) -> bool:
        """Merge a load of reviews, which must not overlap any other load. Return False if already merged."""
        load = Load(load_name)
        if self.messages.version().holds(load):
            return False
        scratch = ScratchSpace(reviews.sparkSession, "reviews")
        # Every stored row belongs to a known message, so the ID lookup can skip merging rows by key.
        stored = self.messages.stored_rows(self.messages.published())
        reviewed_ids = stored.select("message_id").join(
            reviews.select("message_id").distinct(), "message_id", "left_semi"
        )
        matched_ids = reviewed_ids.distinct().withColumn("matched", F.lit(True))
        joined = scratch.save(skew_join(reviews, matched_ids, ["message_id"], "left"))
        # Run the merge last, because its commit marks the whole load as complete.
        self.unmatched.append(
            joined.rows.filter("matched IS NULL").select(reviews.columns), load
        )
        updates = joined.rows.filter("matched").select(
            "message_id",
            *[
                F.lit(None).cast("long").alias(name)
                for name in ("risk_score", "original_label")
            ],
            decided_review_struct().alias("deciding"),
            F.lit(1).alias("reviews"),
        )
        self.messages.merge(_merge_label_rows(updates), load)
        scratch.discard(joined)
        return True

    def read(self) -> DataFrame:
        """Return each message with its evaluation label: the latest verdict, falling back to the original label."""
        return self.messages.read().selectExpr(
            "message_id",
            "risk_score",
            "original_label",
            "coalesce(deciding.verdict, original_label) AS is_fraud",
            "deciding.review_id",
            "reviews",
        )


def _init_review_columns(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "message_id",
        "risk_score",
        "is_fraud AS original_label",
        "CAST(NULL AS struct<review_hour: bigint, review_id: bigint, verdict: bigint>) AS deciding",
        "0L AS reviews",
    )


def _merge_label_rows(rows: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name) for name in ("risk_score", "original_label", "deciding")
    ]
    return rows.groupBy("message_id").agg(*max_exprs, F.sum("reviews").alias("reviews"))
