"""Extract auditable rules from the leaves of a shallow decision tree trained on labelled payments.

Rules are restricted to round thresholds. This keeps them readable and makes all payments in the same
bin equivalent, so one scan aggregates them into weighted examples that are used both for training and
for exact coverage counts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.functions.money import HALF_CENT
from riskmill.learning.features import (
    filter_complete_examples,
    feature_vector,
    min_leaf_weight_fraction,
)
from riskmill.operators.grids import create_report_df
from riskmill.operators.scoring import (
    BALANCE_ERROR_COLUMNS,
    BALANCE_COLUMNS,
    STAGING_COLUMN_MAP,
)
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace, make_scratch_path

# Rules use the raw column names so they can run directly against the source table.
_RAW_NAMES = {staged: raw for raw, staged in STAGING_COLUMN_MAP.items()}
# Half a cent, then 1, 2, 5, 10, 20, 50 and so on.
_AMOUNT_THRESHOLDS = (
    HALF_CENT,
    *[digit * 10.0**power for power in range(13) for digit in (1, 2, 5)],
)
_MIN_LEAF_SIZE = 5


@dataclass(frozen=True)
class Rule:
    """A SQL condition with its counts of matching payments and frauds."""

    condition: str
    txns: int
    frauds: int

    @property
    def fraud_rate(self) -> float:
        """The fraction of matching payments that are fraudulent."""
        return self.frauds / self.txns


def learn_readable_rules(
    features_df: DataFrame, depth: int = 4, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Learn rules of up to ``depth`` comparisons, ordered by descending fraud rate.

    Every complete payment matches exactly one rule. A greedy tree can miss feature interactions, so it is used
    only if its impurity is no higher than that of the hand-written baseline on amount and drained sender balance.
    """
    # Balance errors have no threshold at 0, so no rule can depend on floating-point noise.
    base_thresholds = {sign * value for value in _AMOUNT_THRESHOLDS for sign in (-1, 1)}
    thresholds = {
        _RAW_NAMES[name]: sorted(base_thresholds | {0.0, float(screen.large_amount)})
        for name in ("amount", *BALANCE_COLUMNS)
    }
    thresholds |= dict.fromkeys(BALANCE_ERROR_COLUMNS, sorted(base_thresholds))
    baseline = [
        f"amount {amount_op} {_format_threshold(screen.large_amount)} AND newbalanceOrig {balance_op} 0"
        for amount_op in ("<=", ">")
        for balance_op in ("<=", ">")
    ]
    scratch = ScratchSpace(features_df.sparkSession, "readable-rules")
    payments_df = filter_complete_examples(features_df).withColumnsRenamed(_RAW_NAMES)
    examples = scratch.save(_count_by_bin(payments_df, thresholds), txns=F.sum("txns"))
    rules: list[Rule] = []
    if examples.count:
        rules = min(
            _evaluate_candidates(
                examples.rows,
                [_fit_leaf_conditions(examples, thresholds, depth), baseline],
            ),
            key=_impurity,
        )
    scratch.discard(examples)
    rules.sort(key=lambda rule: (-rule.fraud_rate, -rule.txns, rule.condition))
    return create_report_df(
        features_df.sparkSession,
        [
            (rule_id, rule.condition, rule.txns, rule.frauds, rule.fraud_rate)
            for rule_id, rule in enumerate(rules, 1)
        ],
        "rule_id long, condition string, txns long, frauds long, fraud_rate double",
    )


def _count_by_bin(
    payments_df: DataFrame, thresholds: dict[str, list[float]]
) -> DataFrame:
    """Count payments and frauds per bin. Rounding values up to the next threshold preserves all rule comparisons."""
    # Bucketizer includes the lower bound but rules include the upper bound, so negate values before bucketing.
    negated_df = payments_df.select(
        "isFraud", *[(0 - F.col(name)).alias(f"minus_{name}") for name in thresholds]
    )
    splits = [
        [-math.inf, *[0 - edge for edge in reversed(bin_edges)], math.inf]
        for bin_edges in thresholds.values()
    ]
    binned_df = Bucketizer(
        splitsArray=splits,
        inputCols=negated_df.columns[1:],
        outputCols=list(thresholds),
    ).transform(negated_df)

    def upper_bound_sql(name: str) -> str:
        bounds = ", ".join(
            f"{bound!r}D"
            for bound in (2 * thresholds[name][-1], *reversed(thresholds[name]))
        )
        return f"array({bounds})[int({name})] AS {name}"

    counts_df = binned_df.groupBy(*thresholds).agg(
        F.count("*").alias("txns"), F.sum("isFraud").alias("frauds")
    )
    return counts_df.selectExpr(*map(upper_bound_sql, thresholds), "txns", "frauds")


def _fit_leaf_conditions(
    examples: MaterializedTable, thresholds: dict[str, list[float]], depth: int
) -> list[str]:
    """Fit a tree and return a SQL condition per leaf. Regression keeps splits that change only the fraud rate."""
    spark = examples.rows.sparkSession
    feature_names = list(thresholds)
    min_fraction = min_leaf_weight_fraction(_MIN_LEAF_SIZE, examples.totals["txns"])
    estimator = DecisionTreeRegressor(
        weightCol="txns",
        maxDepth=depth,
        maxBins=128,
        minWeightFractionPerNode=min_fraction,
    )
    train_df = examples.rows.select(
        feature_vector(list(map(F.col, feature_names))),
        F.expr("frauds / txns AS label"),
        "txns",
    )
    path = make_scratch_path(spark, "rule-tree")
    estimator.setSeed(0).fit(train_df).save(path)
    nodes = {node.id: node for node in spark.read.parquet(f"{path}/data").collect()}

    def iter_leaf_conditions(node: Row, bounds: dict[str, str]) -> Iterator[str]:
        """Yield each leaf's condition, keeping only the deepest (tightest) bound per column and operator."""
        if node.leftChild < 0:
            yield " AND ".join(
                f"{comparison} {threshold}" for comparison, threshold in bounds.items()
            ) or "TRUE"
            return
        name = feature_names[node.split.featureIndex]
        split_value = node.split.leftCategoriesOrThreshold[0]
        threshold = _format_threshold(
            max(threshold for threshold in thresholds[name] if threshold <= split_value)
        )
        yield from iter_leaf_conditions(
            nodes[node.leftChild], bounds | {f"{name} <=": threshold}
        )
        yield from iter_leaf_conditions(
            nodes[node.rightChild], bounds | {f"{name} >": threshold}
        )

    return list(iter_leaf_conditions(nodes[0], {}))


def _evaluate_candidates(
    examples_df: DataFrame, candidates: Sequence[Sequence[str]]
) -> list[list[Rule]]:
    """Count payments and frauds per condition in each candidate rule set, dropping conditions with no matches."""

    def first_match_index(conditions: Sequence[str]) -> Column:
        return F.coalesce(
            *[
                F.when(F.expr(condition), index)
                for index, condition in enumerate(conditions)
            ]
        )

    matched_df = examples_df.select(
        "*",
        F.posexplode(F.array(*map(first_match_index, candidates))).alias(
            "candidate", "rule"
        ),
    )
    coverage_df = matched_df.groupBy("candidate", "rule").agg(
        F.sum("txns"), F.sum("frauds")
    )
    rule_sets: list[list[Rule]] = [[] for _ in candidates]
    for candidate_index, rule_index, txns, frauds in coverage_df.collect():
        rule_sets[candidate_index].append(
            Rule(candidates[candidate_index][rule_index], txns, frauds)
        )
    return rule_sets


def _impurity(rules: Sequence[Rule]) -> float:
    return sum(rule.frauds * (1 - rule.fraud_rate) for rule in rules)


def _format_threshold(threshold: float) -> str:
    return repr(float(threshold)).removesuffix(".0")
