"""Test trained models against exact reference solutions and on held-out payments."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmill.learning import (
    anomalies,
    classifier,
    readable_rules,
    rule_weights,
    segments,
)
from riskmill.learning.features import filter_complete_examples
from riskmill.operators.scoring import (
    BALANCE_ERROR_COLUMNS,
    FLAG_COLUMNS,
    score_payments,
)
from riskmill.operators.signals import compute_roc_auc
from riskmill.plans import challengers
from riskmill.plans.incremental import score_feed
from riskmill.queries import inputs, learned
from riskmill.queries.exploration import RAW_BALANCE_ERRORS_SQL
from riskmill.sinks.table import Table
from riskmill.sources.dataset import raw_transactions, transaction_feed
from tests.support import (
    SUSPICIOUS_OVERRIDES,
    bag,
    make_feed_df,
    make_message,
    make_payment,
    make_raw_df,
    rows,
    run_sql,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weights_match_newtons_method_on_unaggregated_rows(spark, data_dir):
    examples = np.array(
        rows(
            filter_complete_examples(inputs.scored(spark, data_dir)),
            *FLAG_COLUMNS,
            *BALANCE_ERROR_COLUMNS,
            "is_fraud",
        )
    )
    features = np.column_stack(
        [np.ones(len(examples)), examples[:, :3], np.log1p(abs(examples[:, 3:5]))]
    )
    l2_penalty = np.diag([0] + [0.001] * 5)
    expected_weights = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ expected_weights))
        gradient = (
            features.T @ (probs - examples[:, 5]) / len(features)
            + l2_penalty @ expected_weights
        )
        expected_weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features / len(features) + l2_penalty,
            gradient,
        )

    weights = learned.learn_rule_weights(spark, data_dir).collect()
    assert [(row.term, row.train_rows) for row in weights] == [
        (term, len(features)) for term in rule_weights.TERMS
    ]
    assert [row.weight for row in weights] == pytest.approx(expected_weights, abs=0.002)


def test_weights_are_null_without_both_classes(spark):
    weights_df = rule_weights.learn_rule_weights(
        score_payments(make_raw_df(spark, [make_payment(), make_payment(isFraud=2)]))
    )
    assert bag(weights_df, "weight", "train_rows") == {(None, 1): 6}


def test_rules_match_sql_and_have_lower_impurity_than_baseline_split(spark, data_dir):
    not_null_predicate = "error_balance_orig + error_balance_dest IS NOT NULL"
    from_clause = f"FROM ({RAW_BALANCE_ERRORS_SQL}) WHERE isFraud IN (0, 1) AND {not_null_predicate}"
    rules = learned.learn_readable_rules(spark, data_dir).collect()
    assert [rule.rule_id for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 16
    comparison_pattern = r"\w+ (<=|>) -?\d+(\.\d+)?"
    for rule in rules:
        assert re.fullmatch(
            f"{comparison_pattern}( AND {comparison_pattern}){{0,3}}", rule.condition
        )
        assert run_sql(
            data_dir,
            f"SELECT count(*), sum(isFraud) {from_clause} AND {rule.condition}",
        )[1] == [rule[2:4]]
    match_count_expr = " + ".join(f"({rule.condition})::INT" for rule in rules)
    assert run_sql(data_dir, f"SELECT DISTINCT {match_count_expr} {from_clause}")[
        1
    ] == [(1,)]

    _, baseline_impurities = run_sql(
        data_dir,
        f"SELECT sum(isFraud) * (1 - avg(isFraud)) {from_clause} GROUP BY amount > 200000, newbalanceOrig > 0",
    )
    assert sum(rule.frauds * (1 - rule.fraud_rate) for rule in rules) < sum(
        impurity for (impurity,) in baseline_impurities
    )


def test_rules_fall_back_to_baseline_split_when_tree_is_worse(spark):
    payments = [
        make_payment(
            amount=amount,
            newbalanceOrig=new_balance,
            isFraud=int((amount > 2e5) == (new_balance > 0)),
        )
        for amount in (1e5, 3e5)
        for new_balance in (0, 7)
    ]
    rules_df = readable_rules.learn_readable_rules(
        score_payments(make_raw_df(spark, payments * 10)), depth=1
    )
    assert rows(rules_df, "txns", "fraud_rate") == [
        (10, 1.0),
        (10, 1.0),
        (10, 0.0),
        (10, 0.0),
    ]


def test_learns_single_catch_all_rule_without_fraud(spark):
    features_df = score_payments(
        make_raw_df(spark, [make_payment(), make_payment(amount=3e5)])
    )
    assert rows(readable_rules.learn_readable_rules(features_df)) == [
        (1, "TRUE", 2, 0, 0.0)
    ]


def test_segments_converge_with_lower_inertia_than_baseline(spark, medium_dir):
    account_stats = np.array(
        rows(learned.learn_account_segments(spark, medium_dir).drop("origin_account"))
    )
    txns, mean_amount, suspicious_rate, segment_ids = account_stats.T
    points = np.column_stack([np.log(txns), np.log(mean_amount), suspicious_rate])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment_ids
    ).mean() >= 0.98
    assert compute_inertia(segment_ids) < compute_inertia(
        2 * (txns > 1) + (suspicious_rate >= 0.5)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [(range(1, 121), 5), ([7] * 10, 1), ([7, 7, 9], 2), ([], 0)],
)
def test_segment_count_matches_distinct_amounts_up_to_limit(spark, amounts, expected):
    raw_df = make_raw_df(
        spark,
        [
            make_payment(nameOrig=f"C{n}", amount=amount)
            for n, amount in enumerate(amounts)
        ],
    )
    assignments = set(
        rows(
            segments.learn_account_segments(score_payments(raw_df)),
            "mean_amount",
            "segment",
        )
    )
    assert len(assignments) == len(set(amounts))
    assert len({segment for _, segment in assignments}) == expected
    assert all(0 <= segment <= 4 for _, segment in assignments)


def test_classifier_outperforms_rules_on_feed_without_label_leakage(
    spark, medium_dir, tmp_path
):
    feed_df = transaction_feed(spark, medium_dir)
    predictions_df = challengers.evaluate_challenger_model(
        raw_transactions(spark, medium_dir), feed_df, str(tmp_path)
    )
    valid_df = predictions_df.filter("fraud_probability BETWEEN 0 AND 1")
    assert bag(valid_df, "message_id") == bag(score_feed(feed_df), "message_id")
    auc_by_signal = dict(
        rows(Table(spark, f"{tmp_path}/comparison").read(), "signal", "auc")
    )
    assert auc_by_signal["fraud_probability"] > auc_by_signal["risk_score"] + 0.03

    model = Table(spark, f"{tmp_path}/predictions").version().notes["model"]
    relabelled_df = score_feed(
        feed_df.withColumns({"isFraud": F.lit(1), "isFlaggedFraud": F.lit(1)})
    )
    prediction_columns = ("message_id", "fraud_probability")
    assert bag(
        classifier.apply_classifier(relabelled_df, model), *prediction_columns
    ) == bag(predictions_df, *prediction_columns)


@pytest.mark.parametrize(("label", "probability"), [(None, 2 / 3), (0, 0.0), (1, 1.0)])
def test_classifier_handles_single_class_or_unlabelled_training_data(
    spark, tmp_path, label, probability
):
    raw_df = make_raw_df(spark, [make_payment(isFraud=label)])
    feed_df = make_feed_df(spark, [make_message(1, step=None, **SUSPICIOUS_OVERRIDES)])
    assert rows(
        challengers.evaluate_challenger_model(raw_df, feed_df, str(tmp_path)),
        "fraud_probability",
    ) == [(probability,)]


def test_anomaly_scores_detect_fraud_missed_by_rules(spark, medium_dir):
    unflagged_df = learned.learn_anomaly_scores(spark, medium_dir).filter(
        "NOT is_suspicious"
    )
    assert (
        compute_roc_auc(unflagged_df, {"anomaly": F.col("anomaly_score")}).first().auc
        > 0.7
    )


def test_anomaly_scoring_is_unsupervised_and_reports_main_reason(spark):
    def make_unlabelled_df(payments):
        return score_payments(make_raw_df(spark, payments)).drop(
            "is_fraud", "is_flagged_fraud"
        )

    model = anomalies.train_anomaly_model(make_unlabelled_df([make_payment()] * 50))
    null_payment = dict.fromkeys(make_payment()) | {"type": "CASH_OUT"}
    scored_df = anomalies.score_anomalies(
        make_unlabelled_df([make_payment(), make_payment(step=4), null_payment]), model
    )
    typical_row, night_row, null_row = scored_df.collect()
    assert (
        typical_row.anomaly_score < 1 < night_row.anomaly_score < null_row.anomaly_score
    )
    assert night_row.main_reason == "hour_of_day: 3"
