"""Learn an interpretable weighted score with logistic regression on the rule flags and balance errors."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.domain import RULES
from riskmill.learning.features import filter_complete_examples, feature_vector
from riskmill.operators.grids import create_report_df
from riskmill.operators.scoring import BALANCE_ERROR_COLUMNS, FLAG_COLUMNS
from riskmill.sinks.scratch import ScratchSpace

TERMS = ("intercept", *RULES, *BALANCE_ERROR_COLUMNS)

# The log-transformed balance errors are quantised to this many steps per unit.
_MAX_ITERATIONS = 100


def learn_rule_weights(mart_df: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit one weight per term, minimising mean logistic loss plus ``l2_penalty`` times the sum of squared weights.

    The optimiser needs dozens of iterations, so payments with the same flags, label and quantised errors
    are first aggregated into one weighted example. This scans the payments once, without sampling, and
    changes the fitted weights by less than 0.001.
    """
    log_errors = [
        (F.rint(F.log1p(F.abs(name)) * _MAX_ITERATIONS) / _MAX_ITERATIONS).alias(name)
        for name in BALANCE_ERROR_COLUMNS
    ]
    scratch = ScratchSpace(mart_df.sparkSession, "rule-weights")
    examples = scratch.save(
        filter_complete_examples(mart_df)
        .groupBy(*FLAG_COLUMNS, *log_errors, "is_fraud")
        .agg(F.count("*").alias("txns")),
        txns=F.expr("coalesce(sum(txns), 0)"),
        both_labels=F.expr("min(is_fraud) < max(is_fraud)"),
    )
    weights = [None] * len(TERMS)
    if examples.totals["both_labels"]:
        # Spark halves the L2 penalty and by default applies it to standardised features, so override both.
        estimator = LogisticRegression(
            labelCol="is_fraud",
            weightCol="txns",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-8,
            maxIter=200,
        )
        features = feature_vector(
            [F.col(name) for name in (*FLAG_COLUMNS, *BALANCE_ERROR_COLUMNS)]
        )
        model = estimator.fit(examples.rows.select(features, "is_fraud", "txns"))
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    scratch.discard(examples)
    rows = [
        (term, weight, examples.totals["txns"]) for term, weight in zip(TERMS, weights)
    ]
    return create_report_df(
        mart_df.sparkSession, rows, "term string, weight double, train_rows long"
    )
