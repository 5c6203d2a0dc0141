"""Evaluate the screen against the fraud labels and backtest alternative settings.

Each report aggregates the scored payments to a few counts in one scan and derives its metrics
from those, so evaluating more settings needs no extra scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.domain import (
    DEFAULT_SCREEN,
    FRAUD_TYPES,
    LABELS,
    MAX_SCORE,
    RULES,
    Screen,
)
from riskmill.functions import (
    day_number,
    from_cents,
    indicator,
    ratio,
    to_cents,
    total_where,
)
from riskmill.operators.grids import cross_join_settings, pad_key_combinations
from riskmill.operators.sampling import LEGITIMATE_FRACTION
from riskmill.operators.scoring import FLAG_COLUMNS

# Score thresholds for first-line screening and for automatic action.
THRESHOLDS = (2, 3)
LARGE_AMOUNTS = (50_000, 100_000, 200_000, 500_000, 1_000_000)
REVIEW_COSTS = (1_000, 10_000, 100_000)


def labelled(scored: DataFrame) -> DataFrame:
    """Filter to payments with a valid label, either fraud or legitimate."""
    return scored.filter(F.col("is_fraud").isin(*LABELS))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count payments by prediction and label. Null and invalid labels get their own rows."""
    return _count_transactions(scored, "is_suspicious", "is_fraud").orderBy(
        "is_suspicious", "is_fraud"
    )


def precision_recall(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, the unlabelled count, recall and precision, overall or per group."""
    unlabelled = total_where(
        ~F.col("is_fraud").isin(*LABELS).eqNullSafe(True), "txns"
    ).alias("unlabelled")
    grouped = scored.withColumn("txns", F.lit(1)).groupBy(*by)
    return _with_precision_recall(
        grouped.agg(*_confusion_aggregates(F.col("is_suspicious")), unlabelled)
    )


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute confusion matrix counts, recall and precision at each score threshold."""
    grid = cross_join_settings(
        _count_transactions(scored, "risk_score", "is_fraud"), threshold=thresholds
    )
    return _with_precision_recall(
        grid.groupBy("threshold").agg(
            *_confusion_aggregates(F.expr("risk_score >= threshold"))
        )
    )


def backtest_settings_grid(
    scored: DataFrame,
    large_amounts: Sequence[float] = LARGE_AMOUNTS,
    thresholds: Sequence[int] = range(1, MAX_SCORE + 1),
) -> DataFrame:
    """Backtest every pair of amount limit and threshold, with alerts gained and lost versus the current settings."""
    limit_reached = F.array_max(
        F.array(*[F.when(F.col("amount") >= limit, limit) for limit in large_amounts])
    )
    other_rules = F.expr("risk_score - flag_large_amount AS other_rules")
    counts = _count_transactions(
        labelled(scored),
        other_rules,
        limit_reached.alias("limit_reached"),
        "is_suspicious",
        "is_fraud",
    )
    is_flagged = F.col("other_rules") + indicator(
        F.expr("limit_reached >= large_amount")
    ) >= F.col("threshold")
    is_currently_flagged = F.col("is_suspicious")
    grid_counts = (
        cross_join_settings(counts, large_amount=large_amounts, threshold=thresholds)
        .groupBy("large_amount", "threshold")
        .agg(
            *_confusion_aggregates(is_flagged),
            total_where(is_flagged & ~is_currently_flagged, "txns").alias(
                "alerts_gained"
            ),
            total_where(~is_flagged & is_currently_flagged, "txns").alias(
                "alerts_lost"
            ),
        )
    )
    return _with_precision_recall(grid_counts).selectExpr(
        "large_amount",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "recall",
        "precision",
        "alerts_gained",
        "alerts_lost",
    )


def threshold_cost_tradeoff(
    scored: DataFrame, review_costs: Sequence[float] = REVIEW_COSTS
) -> DataFrame:
    """Compute each threshold's review cost plus missed fraud amount, and mark the cheapest for each cost per alert.

    The thresholds range from flagging everything to flagging nothing.
    """
    fraud_cents = total_where(F.expr("is_fraud = 1 AND amount > 0"), to_cents("amount"))
    by_score = scored.groupBy("risk_score").agg(
        F.count("*").alias("txns"), fraud_cents.alias("stolen_cents")
    )
    is_flagged = F.expr("risk_score >= threshold")
    cost_window = Window.partitionBy("review_cost").orderBy("total_cost", "threshold")
    return (
        cross_join_settings(
            by_score, review_cost=review_costs, threshold=range(MAX_SCORE + 2)
        )
        .groupBy("review_cost", "threshold")
        .agg(
            total_where(is_flagged, "txns").alias("alerts"),
            from_cents(total_where(~is_flagged, "stolen_cents")).alias("missed_amount"),
        )
        .withColumn(
            "total_cost",
            from_cents(
                to_cents(F.expr("alerts * review_cost")) + to_cents("missed_amount")
            ),
        )
        .withColumn("is_best", F.row_number().over(cost_window) == 1)
    )


def prevalence_corrected_precision(
    scored: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    sample_fraction: float = LEGITIMATE_FRACTION,
) -> DataFrame:
    """Extrapolate to the full population from a sample that keeps all fraud and downsamples the rest."""
    weight = 1 / sample_fraction
    fraud_count = F.expr("tp + fn")
    legitimate_count = F.expr("fp + tn")
    expected_alerts = F.col("tp") + F.col("fp") * weight
    return threshold_sweep(scored, thresholds).select(
        "threshold",
        "tp",
        "fp",
        F.round(expected_alerts).cast("long").alias("expected_alerts"),
        F.col("precision").alias("sample_precision"),
        ratio("tp", expected_alerts).alias("corrected_precision"),
        ratio(fraud_count, fraud_count + legitimate_count * weight).alias(
            "corrected_prevalence"
        ),
    )


def rule_effectiveness(mart: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Evaluate each rule in isolation, alongside the source system's fraud flag.

    ``decisive_alerts`` are the alerts that would be lost without the rule.
    """
    counts = _count_transactions(
        labelled(mart),
        *FLAG_COLUMNS,
        F.expr("is_flagged_fraud = 1 AS source_flag"),
        "risk_score",
        "is_fraud",
    )
    signal = F.col("signal")
    is_fraud = F.expr("is_fraud = 1")
    has_fired = F.coalesce(
        *[
            F.when(signal == rule, F.col(flag) == 1)
            for rule, flag in zip(RULES, FLAG_COLUMNS)
        ],
        "source_flag",
    )
    fired_count = total_where(has_fired, "txns")
    true_positives = total_where(has_fired & is_fraud, "txns")
    decisive_count = total_where(
        has_fired & (F.col("risk_score") == screen.threshold), "txns"
    )
    return (
        cross_join_settings(counts, signal=(*RULES, "source_flag"))
        .groupBy("signal")
        .agg(
            fired_count.alias("fired"),
            true_positives.alias("caught"),
            ratio(true_positives, fired_count).alias("precision"),
            ratio(true_positives, total_where(is_fraud, "txns")).alias("recall"),
            F.when(signal.isin(*RULES), decisive_count).alias("decisive_alerts"),
        )
    )


def daily_screen_performance(scored: DataFrame) -> DataFrame:
    """Compute daily alert volume, precision and recall, plus trailing 7-day precision and recall."""
    is_flagged = F.col("is_suspicious")
    daily_counts = (
        scored.dropna(subset=["step_hour"])
        .withColumn("txns", F.lit(1))
        .groupBy(day_number("step_hour").alias("day_number"))
        .agg(F.count_if(is_flagged).alias("alerts"), *_confusion_aggregates(is_flagged))
    )
    # This window is unpartitioned, but its input has only one row per day.
    trailing_window = Window.orderBy("day_number").rangeBetween(-6, 0)
    tp, fp, fn = (F.sum(name).over(trailing_window) for name in ("tp", "fp", "fn"))
    return _with_precision_recall(daily_counts).select(
        "day_number",
        "alerts",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        ratio(tp, tp + fp).alias("precision_7d"),
        ratio(tp, tp + fn).alias("recall_7d"),
    )


def score_drift(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) between two sets of scored payments, binned by type and score.

    Add-one smoothing keeps the drift finite for empty bins.
    """
    scores = range(MAX_SCORE + 1)
    bin_cols = ("transaction_type", "risk_score")
    combined = base.selectExpr(*bin_cols, "'base' AS side").unionByName(
        feed.selectExpr(*bin_cols, "'feed' AS side")
    )
    bin_counts = (
        pad_key_combinations(combined, transaction_type=FRAUD_TYPES, risk_score=scores)
        .groupBy(*bin_cols)
        .agg(
            F.expr("count_if(side = 'base') AS base_txns"),
            F.expr("count_if(side = 'feed') AS feed_txns"),
        )
    )
    global_window = Window.partitionBy()

    def smoothed_share(count_col: str) -> Column:
        smoothed = F.col(count_col) + 1
        return smoothed / F.sum(smoothed).over(global_window)

    return (
        bin_counts.withColumns(
            {
                "base_share": smoothed_share("base_txns"),
                "feed_share": smoothed_share("feed_txns"),
            }
        )
        .withColumn(
            "drift", F.expr("(feed_share - base_share) * ln(feed_share / base_share)")
        )
        .withColumn("total_drift", F.sum("drift").over(global_window))
    )


def _count_transactions(scored: DataFrame, *by: Column | str) -> DataFrame:
    return scored.groupBy(*by).agg(F.count("*").alias("txns"))


def _confusion_aggregates(is_flagged: Column) -> list[Column]:
    """Build sums of ``txns`` for the four confusion matrix cells, excluding unlabelled payments."""
    is_fraud = F.expr("is_fraud = 1")
    is_legit = F.expr("is_fraud = 0")
    conditions = {
        "tp": is_flagged & is_fraud,
        "fp": is_flagged & is_legit,
        "fn": ~is_flagged & is_fraud,
        "tn": ~is_flagged & is_legit,
    }
    return [
        total_where(condition, "txns").alias(name)
        for name, condition in conditions.items()
    ]


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "recall": ratio("tp", F.expr("tp + fn")),
            "precision": ratio("tp", F.expr("tp + fp")),
        }
    )
