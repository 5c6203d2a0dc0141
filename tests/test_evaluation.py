"""Test evaluation metrics against known tuning results and brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmill.operators import confidence, evaluation, reports, signals
from riskmill.operators.grids import create_report_df
from riskmill.queries import inputs
from tests.support import rows


@pytest.fixture
def tuned(spark):
    """Return 117,103 scored payments with the score and label distribution used to tune the screening rules."""
    distribution = [
        (3, 1, 2562),
        (3, 0, 16),
        (2, 1, 4258),
        (2, 0, 45744),
        (1, 1, 1393),
        (1, 0, 63130),
    ]
    counts_df = create_report_df(
        spark, distribution, "risk_score long, is_fraud long, n int"
    )
    return counts_df.selectExpr(
        "risk_score",
        "is_fraud",
        "risk_score >= 2 AS is_suspicious",
        "explode(sequence(1, n))",
    )


def test_metrics_match_known_tuning_results(tuned):
    assert rows(reports.scorecards(tuned)) == [(117103, 8213, 52580)]
    confusion_counts = rows(evaluation.confusion_matrix(tuned))
    assert confusion_counts == [
        (False, 0, 63130),
        (False, 1, 1393),
        (True, 0, 45760),
        (True, 1, 6820),
    ]
    review_metrics, auto_action_metrics = sorted(
        rows(evaluation.threshold_sweep(tuned))
    )
    assert review_metrics == pytest.approx(
        (2, 6820, 45760, 1393, 63130, 0.83, 0.13), abs=0.001
    )
    assert auto_action_metrics == pytest.approx(
        (3, 2562, 16, 5651, 108874, 0.312, 0.994), abs=0.001
    )
    assert rows(evaluation.precision_recall(tuned).drop("unlabelled")) == [
        review_metrics[1:]
    ]


def test_recall_decreases_to_zero_as_threshold_increases(tuned):
    sweep = sorted(evaluation.threshold_sweep(tuned, [0, 1, 2, 2, 3, 4]).collect())
    assert [row.threshold for row in sweep] == [0, 1, 2, 3, 4]
    assert {row.tp + row.fp + row.fn + row.tn for row in sweep} == {117103}
    assert [row.recall for row in sweep] == sorted(
        (row.recall for row in sweep), reverse=True
    )
    assert (sweep[0].recall, sweep[-1].recall, sweep[-1].precision) == (1, 0, None)


def test_roc_auc_matches_pairwise_brute_force(spark, awkward_dir):
    scored_df = inputs.scored(spark, awkward_dir)
    labelled_amounts = rows(scored_df.dropna(subset=["amount"]), "amount", "is_fraud")
    positives, negatives = (
        [amount for amount, label in labelled_amounts if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert rows(signals.compute_roc_auc(scored_df, {"size": F.col("amount")})) == [
        (
            "size",
            len(positives),
            len(negatives),
            pytest.approx(u_statistic / len(positives) / len(negatives)),
        )
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_confidence_intervals_match_cluster_bootstrap_by_sender(spark, request, folder):
    scored_df = inputs.scored(spark, request.getfixturevalue(folder))
    payments_pdf = (
        evaluation.labelled(scored_df)
        .select("origin_account", "risk_score", "is_fraud")
        .toArrow()
        .to_pandas()
    )
    sender_codes, unique_senders = payments_pdf["origin_account"].factorize(
        use_na_sentinel=False
    )
    resamples = np.random.default_rng(1).integers(
        len(unique_senders), size=(20_000, len(unique_senders))
    )

    intervals = confidence.bootstrap_confidence_intervals(scored_df).collect()
    assert {row[:2] for row in intervals} == {
        (t, metric) for t in (2, 3) for metric in ("precision", "recall")
    }
    for row in intervals:
        is_flagged = payments_pdf["risk_score"] >= row.threshold
        is_fraud = payments_pdf["is_fraud"] == 1
        true_positives = np.bincount(sender_codes, is_flagged & is_fraud)
        trials = np.bincount(
            sender_codes, is_flagged if row.metric == "precision" else is_fraud
        )
        denominators = trials[resamples].sum(axis=1)
        low, high = np.percentile(
            true_positives[resamples].sum(axis=1)[denominators > 0]
            / denominators[denominators > 0],
            [2.5, 97.5],
        )
        assert row.estimate == true_positives.sum() / trials.sum()
        assert (row.low, row.high) == pytest.approx(
            (low, high), abs=max(0.005, (high - low) / 10)
        )


def test_confidence_intervals_are_null_for_empty_input(spark, empty_dir):
    intervals_df = confidence.bootstrap_confidence_intervals(
        inputs.scored(spark, empty_dir)
    )
    assert rows(intervals_df, "estimate", "low", "high") == [(None, None, None)] * 4
