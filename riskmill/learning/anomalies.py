"""Unsupervised anomaly detection for payments.

The model counts the values of a few categorical features in normal traffic, per transaction type. A new
payment's score is the total surprisal of its feature values in bits: a histogram-based outlier score
(Goldstein and Dengel, 2012). Training is one aggregation, scoring needs no shuffle, and every score
includes its top contributing feature.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions import account_type, hour_of_day
from riskmill.learning.features import direction, signed_log_bucket


def _categorical_features() -> dict[str, Column]:
    """Return the feature columns. Their fixed, low cardinality keeps the model under 2,000 rows for any input."""

    def balance_status(col_name: str) -> Column:
        return (
            F.when(F.isnull(col_name), "missing")
            .when(F.col(col_name) == 0, "empty")
            .otherwise("funded")
        )

    def balance_pattern(side: str, error_col: str) -> Column:
        error_label = F.get(
            F.lit(["under", "even", "over"]), direction(F.col(error_col)) + 1
        )
        return F.concat_ws(
            " ",
            balance_status(f"{side}_balance_before"),
            balance_status(f"{side}_balance_after"),
            error_label,
        )

    return {
        "amount": signed_log_bucket(F.col("amount")),
        "hour_of_day": hour_of_day("step_hour"),
        "sender_books": balance_pattern("origin", "error_balance_orig"),
        "receiver_books": balance_pattern("dest", "error_balance_dest"),
        "parties": F.concat_ws(
            " to ", account_type("origin_account"), account_type("dest_account")
        ),
    }


def _feature_strings() -> dict[str, Column]:
    return {
        name: F.coalesce(value.cast("string"), F.lit("missing"))
        for name, value in _categorical_features().items()
    }


def train_anomaly_model(features_df: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed feature value, and of unseen values, per transaction type."""
    feature_cols = [value.alias(name) for name, value in _feature_strings().items()]
    counts_df = (
        features_df.unpivot("transaction_type", feature_cols, "trait", "value")
        .groupBy("transaction_type", "trait", "value")
        .agg(F.count("*").alias("txns"))
    )
    # Apply Laplace (add-one) smoothing, treating all unseen values as a single category.
    total = (
        F.sum(F.col("txns") + 1).over(Window.partitionBy("transaction_type", "trait"))
        + 1
    )
    return counts_df.withColumns(
        {"bits": F.log2(total / (F.col("txns") + 1)), "unseen_bits": F.log2(total)}
    )


def score_anomalies(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and its top contributor, ``main_reason``. Also supports streaming DataFrames."""
    model_rows = model_df.collect()
    surprisals = []
    for name, value in _feature_strings().items():
        feature_rows = [row for row in model_rows if row.trait == name]
        bits_lookup = _map_literal(
            {f"{row.transaction_type}: {row.value}": row.bits for row in feature_rows}
        )
        unseen_bits = F.lit(max((row.unseen_bits for row in feature_rows), default=0.0))
        bits = F.coalesce(
            F.try_element_at(bits_lookup, F.concat_ws(": ", "transaction_type", value)),
            unseen_bits,
        )
        surprisals.append(
            F.struct(
                bits.alias("bits"),
                F.concat_ws(": ", F.lit(name), value).alias("reason"),
            )
        )
    return (
        features_df.withColumn("_surprises", F.array(*surprisals))
        .withColumn(
            "anomaly_score",
            sum(F.col("_surprises")[index]["bits"] for index in range(len(surprisals))),
        )
        .withColumn("main_reason", F.array_max("_surprises")["reason"])
        .drop("_surprises")
    )


def _map_literal(entries: dict[str, float]) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), "map<string, double>")
