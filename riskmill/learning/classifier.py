"""Random forest challenger model for the three hand-written rules.

To avoid leakage, features use only data available when a payment arrives, excluding labels, IDs and the
payment system's own flag. All features have low cardinality, so any number of payments aggregates to a
bounded table of weighted examples. Training scans the payments once, without sampling.
"""

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions import hour_of_day
from riskmill.learning.features import (
    direction,
    feature_vector,
    min_leaf_weight_fraction,
    signed_log_bucket,
)
from riskmill.operators.evaluation import labelled
from riskmill.operators.scoring import (
    BALANCE_ERROR_COLUMNS,
    BALANCE_COLUMNS,
    FLAG_COLUMNS,
)
from riskmill.operators.signals import compute_roc_auc
from riskmill.sinks.scratch import ScratchSpace

# Fill value for null features. It is below all valid values, so a tree can isolate it with one split.
_MISSING_SENTINEL = -100
# Minimum number of payments per leaf.
_MIN_LEAF_SIZE = 10


class NoExamplesError(ValueError):
    """Raised when there are no labelled payments to train on."""


def train_classifier(
    mart_df: DataFrame,
    path: str,
    num_trees: int = 20,
    max_depth: int = 6,
    seed: int = 0,
) -> None:
    """Fit the model on the labelled payments and save it to ``path``, which must not already exist.

    The trees regress on each example's fraud rate. This gives the same splits as Gini impurity on individual
    payments, and yields a probability even if only one class is present. Bootstrapping is disabled because
    one example may represent millions of payments, so the trees differ only through feature subsampling.
    """
    scratch = ScratchSpace(mart_df.sparkSession, "training-examples")
    features = _feature_columns()
    grouped = labelled(mart_df).groupBy(
        *[value.alias(name) for name, value in features.items()]
    )
    examples = scratch.save(
        grouped.agg(F.expr("count(*) AS txns"), F.expr("avg(is_fraud) AS rate")),
        txns=F.sum("txns"),
    )
    if not examples.count:
        raise NoExamplesError("no scored payment has a label of 0 or 1")
    forest = RandomForestRegressor(
        labelCol="rate",
        weightCol="txns",
        predictionCol="fraud_probability",
        numTrees=num_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=min_leaf_weight_fraction(
            _MIN_LEAF_SIZE, examples.totals["txns"]
        ),
        bootstrap=False,
        seed=seed,
    )
    forest.fit(
        examples.rows.select(
            feature_vector([F.col(name) for name in features]), "rate", "txns"
        )
    ).save(path)
    scratch.discard(examples)


def apply_classifier(mart_df: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``fraud_probability`` to every payment, including those with missing values."""
    features = feature_vector(list(_feature_columns().values()))
    return (
        RandomForestRegressionModel.load(path)
        .transform(mart_df.select("*", features))
        .drop("features")
    )


def compare_with_rules(predictions_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the rule score on the same labelled payments."""
    return compute_roc_auc(
        predictions_df,
        {name: F.col(name) for name in ("fraud_probability", "risk_score")},
    )


def _feature_columns() -> dict[str, Column]:
    features = {
        **{name: F.col(name) for name in (*FLAG_COLUMNS, "risk_score")},
        **{
            name: direction(F.col(name))
            for name in (*BALANCE_COLUMNS, *BALANCE_ERROR_COLUMNS)
        },
        "transfer": F.expr("int(transaction_type = 'TRANSFER')"),
        "amount": signed_log_bucket(F.col("amount")),
        "amount_against_funds": direction(F.expr("amount - origin_balance_before")),
        "time_of_day": F.floor(hour_of_day("step_hour") / 2),
    }
    return {
        name: F.coalesce(value, F.lit(_MISSING_SENTINEL))
        for name, value in features.items()
    }
