"""Evaluation and tuning of the screening rules against the fraud labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import confidence, counterparties, evaluation, reviews, signals
from riskmill.queries import inputs
from riskmill.queries.inputs import DAY_NUMBER_EXPR, DECIMAL_AMOUNT_EXPR, WITH_LAYERS
from riskmill.sources.dataset import label_reviews

_CONFUSION_COUNTS = """
       count(*) FILTER (flagged AND is_fraud = 1) AS tp, count(*) FILTER (flagged AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn, count(*) FILTER (NOT flagged AND is_fraud = 0) AS tn"""
_RECALL_AND_PRECISION = (
    "tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS precision"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored payments by predicted and true label."""
    return evaluation.confusion_matrix(inputs.scored(spark, data_dir))


CONFUSION_MATRIX_SQL = f"{WITH_LAYERS} SELECT is_suspicious, is_fraud, count(*) AS txns FROM scored GROUP BY ALL"


def evaluate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, recall and precision for the default screen."""
    return evaluation.precision_recall(inputs.scored(spark, data_dir))


EVALUATE_SCREEN_SQL = f"""{WITH_LAYERS}
SELECT {_CONFUSION_COUNTS}, count(*) - tp - fp - fn - tn AS unlabelled, {_RECALL_AND_PRECISION}
FROM (SELECT is_suspicious AS flagged, is_fraud FROM scored)"""


def tune_score_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = evaluation.THRESHOLDS,
) -> DataFrame:
    """Compute confusion matrix counts, recall and precision per threshold (default: first-line and auto-action)."""
    return evaluation.threshold_sweep(inputs.scored(spark, data_dir), thresholds)


TUNE_SCORE_THRESHOLD_SQL = f"""{WITH_LAYERS},
trials AS (SELECT *, risk_score >= threshold AS flagged FROM range(2, 4) t(threshold) LEFT JOIN scored ON true)
SELECT threshold, {_CONFUSION_COUNTS}, {_RECALL_AND_PRECISION} FROM trials GROUP BY threshold"""


def tune_amount_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a grid of large-amount limits and score thresholds against the current alerts."""
    return evaluation.backtest_settings_grid(inputs.scored(spark, data_dir))


TUNE_AMOUNT_AND_THRESHOLD_SQL = f"""{WITH_LAYERS},
settings AS (SELECT unnest([50000, 100000, 200000, 500000, 1000000])::BIGINT AS large_amount, threshold
             FROM range(1, 4) t(threshold)),
trials AS (
    SELECT *, flag_zero_dest_balance + flag_origin_emptied + if(amount >= large_amount, 1, 0) >= threshold AS flagged
    FROM settings LEFT JOIN scored ON is_fraud IN (0, 1))
SELECT large_amount, threshold, {_CONFUSION_COUNTS}, {_RECALL_AND_PRECISION}, count(*) FILTER (flagged > is_suspicious) AS alerts_gained,
       count(*) FILTER (flagged < is_suspicious) AS alerts_lost
FROM trials GROUP BY large_amount, threshold"""


def threshold_cost_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare thresholds by the combined cost of missed fraud and analyst review, marking the cheapest."""
    return evaluation.threshold_cost_tradeoff(inputs.scored(spark, data_dir))


THRESHOLD_COST_TRADEOFF_SQL = f"""{WITH_LAYERS},
settings AS (SELECT unnest([1000, 10000, 100000])::BIGINT AS review_cost, threshold FROM range(5) t(threshold)),
outcomes AS (
    SELECT review_cost, threshold, count(*) FILTER (risk_score >= threshold) AS alerts,
           coalesce(sum({DECIMAL_AMOUNT_EXPR}) FILTER (risk_score < threshold AND is_fraud = 1 AND amount > 0), 0) AS missed
    FROM settings LEFT JOIN scored ON true GROUP BY ALL)
SELECT * EXCLUDE (missed), missed::DOUBLE AS missed_amount, (alerts * review_cost + missed)::DOUBLE AS total_cost,
       row_number() OVER (PARTITION BY review_cost ORDER BY total_cost, threshold) = 1 AS is_best
FROM outcomes"""


def prevalence_corrected_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate alert volume and precision on full traffic, assuming a sample of all fraud and 4% of the rest."""
    return evaluation.prevalence_corrected_precision(inputs.scored(spark, data_dir))


PREVALENCE_CORRECTED_PRECISION_SQL = f"""
SELECT threshold, tp, fp, tp + 25 * fp AS expected_alerts, precision AS sample_precision,
       tp / nullif(expected_alerts, 0) AS corrected_precision,
       (tp + fn) / nullif(tp + fn + 25 * (fp + tn), 0) AS corrected_prevalence
FROM ({TUNE_SCORE_THRESHOLD_SQL})"""


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each rule and the source flag, and count alerts that depend on each rule."""
    return evaluation.rule_effectiveness(inputs.scored(spark, data_dir))


RULE_EFFECTIVENESS_SQL = f"""{WITH_LAYERS},
signals(signal, place) AS (
    VALUES ('zero_dest_balance', 1), ('origin_emptied', 2), ('large_amount', 3), ('source_flag', 4)),
trials AS (
    SELECT *, [flag_zero_dest_balance, flag_origin_emptied, flag_large_amount, is_flagged_fraud][place] = 1 AS fires
    FROM signals LEFT JOIN scored ON is_fraud IN (0, 1))
SELECT signal, count(*) FILTER (fires) AS fired, count(*) FILTER (fires AND is_fraud = 1) AS caught,
       caught / nullif(fired, 0) AS precision, caught / nullif(count(*) FILTER (is_fraud = 1), 0) AS recall,
       if(signal = 'source_flag', NULL, count(*) FILTER (fires AND risk_score = 2)) AS decisive_alerts
FROM trials GROUP BY signal"""


def daily_screen_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert volume, precision and recall, plus rolling 7-day precision and recall."""
    return evaluation.daily_screen_performance(inputs.scored(spark, data_dir))


DAILY_SCREEN_PERFORMANCE_SQL = f"""{WITH_LAYERS},
days AS (SELECT {DAY_NUMBER_EXPR} AS day_number, count(*) FILTER (flagged) AS alerts, {_CONFUSION_COUNTS}, {_RECALL_AND_PRECISION}
         FROM (SELECT *, is_suspicious AS flagged FROM scored WHERE step_hour IS NOT NULL) GROUP BY 1)
SELECT d.day_number, d.alerts, d.tp, d.fp, d.fn, d.precision, d.recall,
       sum(w.tp) / nullif(sum(w.tp + w.fp), 0) AS precision_7d, sum(w.tp) / nullif(sum(w.tp + w.fn), 0) AS recall_7d
FROM days d JOIN days w ON d.day_number - w.day_number BETWEEN 0 AND 6 GROUP BY ALL"""


def amount_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the large-amount rule at every possible cutoff."""
    return signals.compute_amount_cutoff_curve(inputs.features(spark, data_dir))


AMOUNT_CUTOFF_CURVE_SQL = f"""{WITH_LAYERS}
SELECT DISTINCT amount AS cutoff, (sum(is_fraud) OVER above)::BIGINT AS tp, count(*) OVER above - tp AS fp,
       tp / (tp + fp) AS precision, tp / nullif(sum(is_fraud) OVER (), 0) AS recall
FROM features WHERE amount IS NOT NULL AND is_fraud IN (0, 1) WINDOW above AS (ORDER BY amount DESC)"""


def signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the risk score, the amount and each balance error as fraud predictors."""
    return signals.rank_signals(inputs.scored(spark, data_dir))


SIGNAL_RANKING_SQL = f"""{WITH_LAYERS},
signals(signal, place) AS (
    VALUES ('risk_score', 1), ('amount', 2), ('error_balance_orig', 3), ('error_balance_dest', 4)),
ranked AS (
    SELECT signal, is_fraud,
           [risk_score, amount, round(abs(error_balance_orig), 2), round(abs(error_balance_dest), 2)][place] AS value,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM signals JOIN scored ON is_fraud IN (0, 1) WHERE value IS NOT NULL
    WINDOW rising AS (PARTITION BY signal ORDER BY value))
SELECT signal, count(*) FILTER (is_fraud = 1) AS frauds, count(*) FILTER (is_fraud = 0) AS legitimate,
       (sum(mid_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * legitimate, 0) AS auc
FROM signals LEFT JOIN ranked USING (signal) GROUP BY signal"""


def balance_error_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of balance errors for fraudulent and legitimate payments."""
    return signals.summarize_balance_errors_by_label(inputs.features(spark, data_dir))


BALANCE_ERROR_BY_LABEL_SQL = f"""{WITH_LAYERS},
sides AS (SELECT transaction_type, is_fraud, unnest(['origin', 'dest']) AS side,
                 abs(unnest([error_balance_orig, error_balance_dest])) AS error
          FROM features WHERE is_fraud IN (0, 1))
SELECT transaction_type, is_fraud, side, count(*) AS txns, count(*) - count(error) AS missing,
       count(gap) AS unreconciled, avg(gap) AS mean_gap, median(gap) AS median_gap
FROM (SELECT *, if(error >= 0.005, error, NULL) AS gap FROM sides) GROUP BY ALL"""


def screen_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for precision and recall, accounting for within-sender correlation."""
    return confidence.bootstrap_confidence_intervals(inputs.scored(spark, data_dir))


def performance_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the screen on the feed before and after analyst verdicts correct the labels."""
    return reviews.evaluate_after_review(
        inputs.read_scored_feed(spark, data_dir), label_reviews(spark, data_dir)
    )


PERFORMANCE_AFTER_REVIEW_SQL = f"""{WITH_LAYERS},
deciding AS (SELECT DISTINCT ON (message_id) * FROM label_reviews WHERE verdict IN (0, 1)
             ORDER BY message_id, review_hour DESC NULLS LAST, review_id DESC),
trials(labels, flagged, is_fraud) AS (
    SELECT 'original', is_suspicious, is_fraud FROM feed_scored UNION ALL
    SELECT 'reviewed', is_suspicious, coalesce(verdict, is_fraud)
    FROM feed_scored LEFT JOIN deciding USING (message_id))
SELECT labels, {_CONFUSION_COUNTS}, count(*) - tp - fp - fn - tn AS unlabelled, {_RECALL_AND_PRECISION} FROM trials GROUP BY labels"""


def new_payee_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud rates of a sender's first and later payments to a receiver, as a candidate fourth rule."""
    return counterparties.new_payee_risk(inputs.scored(spark, data_dir))


NEW_PAYEE_RISK_SQL = f"""{WITH_LAYERS},
pairs AS (SELECT origin_account, dest_account, min(step_hour) AS first_step FROM scored GROUP BY ALL)
SELECT transaction_type, step_hour = first_step AS new_payee, count(*) AS txns,
       count(*) FILTER (is_suspicious) AS flagged, count(*) FILTER (is_fraud = 1) AS frauds,
       count(*) FILTER (is_fraud = 0) AS legitimate, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
FROM scored JOIN pairs USING (origin_account, dest_account) WHERE step_hour IS NOT NULL GROUP BY ALL"""
