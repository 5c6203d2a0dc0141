"""Queries that train machine learning models on the transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.learning import readable_rules, rule_weights, segments
from riskmill.plans import challengers
from riskmill.queries import inputs
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import raw_transactions, transaction_feed


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit interpretable weights for the three rules and two balance errors, to replace the unweighted score."""
    return rule_weights.learn_rule_weights(inputs.scored(spark, data_dir))


def learn_readable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to 16 auditable rules from the labels, as candidates to replace the hand-written rules."""
    return readable_rules.learn_readable_rules(inputs.features(spark, data_dir))


def learn_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments for peer group comparison."""
    return segments.learn_account_segments(inputs.staged(spark, data_dir))


def learn_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the raw table and score the feed with it, as a challenger to the rules."""
    raw_df = raw_transactions(spark, data_dir)
    feed_df = transaction_feed(spark, data_dir)
    return challengers.evaluate_challenger_model(
        raw_df, feed_df, make_scratch_path(spark, "classifier")
    )


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain unsupervised anomaly scores for in-scope feed transactions, relative to the raw table."""
    raw_df = raw_transactions(spark, data_dir)
    feed_df = transaction_feed(spark, data_dir)
    return challengers.score_feed_anomalies(
        raw_df, feed_df, make_scratch_path(spark, "anomalies")
    )
