"""Train challenger models on historical data and score the feed with the saved models."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, MAX_SCORE, Screen
from riskmill.learning import anomalies, classifier
from riskmill.operators.scoring import score_payments
from riskmill.plans.incremental import score_feed
from riskmill.sinks.table import Table, publish_table


def evaluate_challenger_model(
    raw: DataFrame, feed: DataFrame, target: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Train the fraud classifier, score the feed with it, and store a comparison with the rule-based baseline.

    The predictions table records the model path in its metadata. If there is no labelled training data, no
    model is trained and the fraction of rules triggered is used as the fraud probability.
    """
    messages = score_feed(feed, screen)
    model_path = f"{target}/models/{uuid.uuid4().hex}"
    try:
        classifier.train_classifier(score_payments(raw, screen), model_path)
    except classifier.NoExamplesError:
        model_path, scored = None, messages.withColumn(
            "fraud_probability", F.col("risk_score") / MAX_SCORE
        )
    else:
        scored = classifier.apply_classifier(messages, model_path)
    predictions = Table(raw.sparkSession, f"{target}/predictions").replace(
        scored.select("message_id", "risk_score", "is_fraud", "fraud_probability"),
        {"model": model_path},
    )
    publish_table(classifier.compare_with_rules(predictions), f"{target}/comparison")
    return predictions


def score_feed_anomalies(
    raw: DataFrame, feed: DataFrame, target: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Train an anomaly model on in-scope transactions, store it, and score each feed message with it.

    The output includes the rule-based score, because anomalies that the rules miss are of most interest.
    """
    model = publish_table(
        anomalies.train_anomaly_model(score_payments(raw, screen)),
        f"{target}/ordinary_payments",
    )
    return anomalies.score_anomalies(score_feed(feed, screen), model).selectExpr(
        "message_id",
        "transaction_type",
        "amount",
        "anomaly_score",
        "main_reason",
        "risk_score",
        "is_suspicious",
        "is_fraud",
    )
