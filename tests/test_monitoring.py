"""Test alert cases, counterparty patterns, review backlog and completeness against hand-computed results."""

import pytest

from riskmill.operators import completeness, counterparties, profiling, reviews, triage
from riskmill.operators.scoring import score_payments, stg_transactions
from riskmill.plans.incremental import score_feed
from riskmill.sources.schemas import LABEL_REVIEWS
from tests.support import (
    SUSPICIOUS_OVERRIDES,
    make_feed_df,
    make_df,
    make_message,
    make_payment,
    make_raw_df,
    review,
    rows,
)


def scored(spark, payments):
    return score_payments(make_raw_df(spark, payments))


def test_new_case_starts_after_a_day_without_alerts(spark):
    alerts = [
        make_payment(step=step, **SUSPICIOUS_OVERRIDES) for step in (1, 1, 25, 49, None)
    ]
    alert_after_gap = make_payment(
        step=74, amount=2e5, isFraud=1, **SUSPICIOUS_OVERRIDES
    )
    assert sorted(
        rows(
            triage.group_alerts_into_cases(
                scored(spark, [*alerts, make_payment(step=60), alert_after_gap])
            )
        )
    ) == [
        ("C1", 1, 1, 49, 4, 400.0, 2, 0),
        ("C1", 2, 74, 74, 1, 2e5, 3, 1),
    ]


def test_pass_through_detects_pooled_split_and_partially_retained_funds(spark):
    def make_intermediary_payments(account, last_step, last_amount):
        return [
            make_payment(step=10, nameOrig="A", nameDest=account, amount=6000),
            make_payment(step=11, nameOrig=None, nameDest=account, amount=4000),
            make_payment(step=11, nameOrig=account, nameDest=account, amount=1e6),
            make_payment(step=12, nameOrig=account, nameDest="B", amount=5000),
            make_payment(
                step=last_step,
                nameOrig=account,
                nameDest=None,
                amount=last_amount,
                type="CASH_OUT",
            ),
        ]

    payments = (
        make_intermediary_payments("quick", 33, 4000)
        + make_intermediary_payments("slow", 34, 4000)
        + make_intermediary_payments("saver", 33, 3999.99)
    )
    assert rows(counterparties.find_pass_through_hours(scored(spark, payments))) == [
        ("quick", 33, 10000.0, 9000.0)
    ]


def test_fan_in_burst_counts_distinct_senders(spark):
    def make_incoming_payments(receiver, *sender_steps):
        return [
            make_payment(nameDest=receiver, nameOrig=sender, step=step)
            for sender, step in sender_steps
        ]

    collector_payments = make_incoming_payments(
        "collector",
        ("A", 1),
        ("A", 20),
        ("B", 30),
        ("C", 43),
        ("D", 44),
        ("collector", 43),
        (None, 43),
    )
    shop_payments = make_incoming_payments(
        "shop", ("A", 1), ("A", 1), ("A", 2), ("B", 3), ("C", 26)
    )
    assert rows(
        counterparties.find_fan_in_bursts(
            scored(spark, collector_payments + shop_payments)
        )
    ) == [("collector", 3, 43)]


def test_payee_is_new_for_all_payments_in_first_hour(spark):
    payments = [
        make_payment(isFraud=1),
        make_payment(isFraud=None),
        make_payment(step=2),
        make_payment(step=2, nameDest="C3"),
    ]
    assert sorted(rows(counterparties.new_payee_risk(scored(spark, payments)))) == [
        ("TRANSFER", False, 1, 0, 0, 1, 0.0),
        ("TRANSFER", True, 3, 0, 1, 1, 0.5),
    ]


def test_alert_stays_in_backlog_until_first_timestamped_review(spark):
    alerts = [
        make_message(message_id, **SUSPICIOUS_OVERRIDES) for message_id in (1, 1, 2, 3)
    ]
    review_rows = [
        review(1, 1, 750, None),
        review(2, 1, 760, 1),
        review(3, 2, 700, 0),
        review(4, 3, None, 1),
    ]
    backlog_df = reviews.compute_review_backlog(
        score_feed(make_feed_df(spark, alerts)),
        make_df(spark, review_rows, LABEL_REVIEWS),
    )
    assert sorted(rows(backlog_df)) == [(744, 3, 1, 2, 200.0), (750, 0, 1, 1, 100.0)]


def test_reviewed_labels_update_confusion_matrix(spark):
    messages_df = score_feed(
        make_feed_df(
            spark,
            [
                make_message(1, **SUSPICIOUS_OVERRIDES),
                make_message(2, isFraud=None),
                make_message(3),
            ],
        )
    )
    review_rows = [
        review(1, 1, 760, 1),
        review(2, 1, 750, 0),
        review(3, 1, 770, None),
        review(4, 2, None, 1),
    ]
    assert sorted(
        rows(
            reviews.evaluate_after_review(
                messages_df, make_df(spark, review_rows, LABEL_REVIEWS)
            )
        )
    ) == [
        ("original", 0, 1, 0, 1, 1, None, 0.0),
        ("reviewed", 1, 0, 1, 1, 0, 0.5, 1.0),
    ]


def test_delay_distribution_covers_all_messages_with_event_time(spark):
    messages = [
        make_message(1),
        make_message(2),
        make_message(3, step=743),
        make_message(4, step=1),
        make_message(5, step=None),
    ]
    delays_df = completeness.arrival_delay_distribution(make_feed_df(spark, messages))
    assert sorted(rows(delays_df)) == [(0, 2, 0.5), (1, 1, 0.75), (743, 1, 1.0)]


def test_volume_anomalies_include_missing_and_doubled_hours_but_not_off_peak_hours(
    spark,
):
    volumes = {day * 24 + hour: 100 for day in range(5) for hour in (10, 11)} | {
        3: 4,
        34: 0,
        59: 200,
        107: 0,
    }
    staged_df = stg_transactions(
        make_raw_df(
            spark,
            [make_payment(step=step) for step, n in volumes.items() for _ in range(n)],
        )
    )
    assert sorted(rows(completeness.find_hourly_volume_anomalies(staged_df))) == [
        (34, 9, 0, 100.0),
        (59, 10, 200, 100.0),
    ]


def test_diff_rows_compares_occurrence_counts_without_primary_key(spark):
    unchanged = make_payment(amount=None)
    duplicated = make_payment(amount=1)
    deleted = make_payment(amount=2)
    before_df = make_raw_df(spark, [unchanged, duplicated, deleted])
    diff_df = profiling.diff_rows(
        before_df, make_raw_df(spark, [unchanged, *[duplicated] * 2])
    )
    assert sorted(rows(diff_df, "amount", "copies_before", "copies_after")) == [
        (1.0, 1, 2),
        (2.0, 1, 0),
    ]


@pytest.mark.parametrize("lost_days", [[2], [1, 2]])
def test_volume_anomalies_include_fully_missing_days(spark, lost_days):
    steps = [
        day * 24 + hour for day in range(5) if day not in lost_days for hour in (10, 11)
    ]
    staged_df = stg_transactions(
        make_raw_df(spark, [make_payment(step=step) for step in steps] * 100)
    )
    expected = [
        (day * 24 + hour, hour - 1, 0, 100.0) for day in lost_days for hour in (10, 11)
    ]
    assert (
        sorted(rows(completeness.find_hourly_volume_anomalies(staged_df))) == expected
    )


def test_pass_through_ignores_outflows_that_precede_inflows(spark):
    def make_cash_flows(account, *amounts_by_step):
        parties_by_direction = {
            True: {"nameOrig": None, "nameDest": account},
            False: {"nameOrig": account, "nameDest": None},
        }
        return [
            make_payment(
                step=step, amount=abs(amount), **parties_by_direction[amount > 0]
            )
            for step, amount in amounts_by_step
        ]

    payments = [
        *make_cash_flows("sent first", (1, -10_000), (20, 10_000), (21, -0.01)),
        *make_cash_flows("sent early", (1, 100), (2, -9000), (20, 9900), (21, -1000)),
        *make_cash_flows("sent twice", (1, -10_000), (20, 10_000), (21, -9500)),
        *make_cash_flows("own funds", (20, 10_000), (21, -50_000)),
    ]
    assert rows(counterparties.find_pass_through_hours(scored(spark, payments))) == [
        ("sent twice", 21, 10000.0, 9500.0)
    ]


def test_evidence_lists_each_entry_once_with_its_nearest_alert(spark):
    alerts = [
        make_payment(step=step, nameOrig="A", nameDest=None, **SUSPICIOUS_OVERRIDES)
        for step in (100, 110, 110)
    ]
    incoming_payments = [
        make_payment(step=step, nameOrig="B", nameDest="A", type="DEBIT")
        for step in (75, 76, 105, 106, 134, 135)
    ]
    self_payment = make_payment(
        step=101, nameOrig="A", nameDest="A", type="PAYMENT", **SUSPICIOUS_OVERRIDES
    )
    evidence_df = triage.find_alert_evidence(
        stg_transactions(
            make_raw_df(spark, [*alerts, *incoming_payments, self_payment])
        )
    )
    assert sorted(
        rows(evidence_df, "step_hour", "direction", "alert_step", "is_alert")
    ) == [
        (76, "in", 100, False),
        (100, "out", 100, True),
        (101, "in", 100, False),
        (101, "out", 100, False),
        (105, "in", 100, False),
        (106, "in", 110, False),
        (110, "out", 110, True),
        (110, "out", 110, True),
        (134, "in", 110, False),
    ]
