"""Helpers for selecting training rows, bucketing amounts and assembling feature vectors."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions.money import HALF_CENT
from riskmill.operators.evaluation import labelled
from riskmill.operators.scoring import BALANCE_COLUMNS

_MAX_MAGNITUDE = 30


def filter_complete_examples(features_df: DataFrame) -> DataFrame:
    """Return the labelled payments whose amount and four balances are all non-null."""
    return labelled(features_df).dropna(subset=["amount", *BALANCE_COLUMNS])


def signed_log_bucket(amount: Column) -> Column:
    """Bucket an amount on a signed log scale from -30 to 30, with two buckets per power of ten. Preserves nulls."""
    magnitude = F.least(F.ceil(F.log10(1 + F.abs(amount)) * 2), F.lit(_MAX_MAGNITUDE))
    return (F.signum(amount) * magnitude).cast("int")


def direction(amount: Column) -> Column:
    """Return the sign (-1, 0 or 1) of an amount rounded to the nearest cent. Preserves nulls."""
    return (amount >= HALF_CENT).cast("int") - (amount <= -HALF_CENT).cast("int")


def min_leaf_weight_fraction(min_leaf_size: int, num_payments: int) -> float:
    """Convert a minimum number of payments per leaf to Spark's ``minWeightFractionPerNode``, capped at 0.25."""
    return min(min_leaf_size / num_payments, 0.25)


def feature_vector(feature_cols: list[Column]) -> Column:
    """Assemble columns into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )
