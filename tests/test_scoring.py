"""Test scoring rules, models and reports on hand-written payments against hand-computed results."""

import pytest

from riskmill import Screen
from riskmill.operators import profiling, reports, scoring, star
from tests.support import bag, make_payment, make_raw_df, rows


@pytest.fixture
def mart(boundary):
    return scoring.score_payments(boundary)


def test_computes_balance_errors_flags_and_scores(mart):
    assert rows(
        mart,
        *scoring.BALANCE_ERROR_COLUMNS,
        *scoring.FLAG_COLUMNS,
        "risk_score",
        "is_suspicious",
    ) == [
        (0, 200000, 1, 1, 1, 3, True),
        (0, 0, 0, 1, 0, 1, False),
        (250000, 0, 0, 1, 1, 2, True),
        (0, 0, 0, 0, 0, 0, False),
        (0, 0, 0, 0, 0, 0, False),
        (0, 10000.5, 1, 0, 0, 1, False),
        (0, 0, 1, 0, 0, 1, False),
        (None, None, 0, 0, 1, 1, False),
    ]


def test_large_amount_and_threshold_are_configurable(boundary):
    mart_df = scoring.score_payments(boundary, Screen(large_amount=10_000, threshold=1))
    assert rows(mart_df, "risk_score") == [
        (3,),
        (2,),
        (2,),
        (0,),
        (1,),
        (2,),
        (1,),
        (1,),
    ]
    assert mart_df.filter("is_suspicious").count() == 7


def test_staging_only_renames_columns(boundary):
    assert rows(scoring.stg_transactions(boundary)) == rows(boundary)


def test_filter_fraud_types_accepts_custom_types(boundary):
    assert (
        scoring.filter_fraud_types(
            scoring.stg_transactions(boundary), ["DEBIT"]
        ).count()
        == 2
    )


def test_account_dimension_and_top_n_reports(mart):
    accounts_df = star.dim_accounts(mart)
    assert rows(reports.top_accounts_by_rate(accounts_df)) == [
        ("C2", "customer", 1, 250000, 0, 1, 1.0),
        ("C1", "customer", 2, 399999.5, 2, 1, 0.5),
        ("M3", "merchant", 3, 29000.5, 0, 0, 0.0),
        ("C5", "customer", 1, 300000, 0, 0, 0.0),
        ("c4", "unknown", 1, 0, 0, 0, 0.0),
    ]
    assert rows(
        reports.report_top_accounts_by_flags(accounts_df, limit=3), "origin_account"
    ) == [("C1",), ("C2",), ("C5",)]


def test_type_dimension_covers_unscored_types(boundary, mart):
    types_df = star.dim_transaction_types(scoring.stg_transactions(boundary))
    assert rows(reports.types_by_fraud_rate(types_df)) == [
        ("CASH_OUT", 3, 1, 0.3333),
        ("TRANSFER", 5, 1, 0.2),
        ("CASH_IN", 1, 0, 0.0),
        ("DEBIT", 2, 0, 0.0),
        ("PAYMENT", 1, 0, 0.0),
    ]
    assert rows(reports.compute_type_volume_with_rate(mart, types_df)) == [
        ("TRANSFER", 0.2, 5),
        ("CASH_OUT", 0.3333, 3),
    ]


def test_time_reports_are_sorted_chronologically(boundary, mart):
    time_df = star.dim_time(scoring.stg_transactions(boundary))
    assert rows(reports.first_time_steps(time_df, limit=5)) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (24, 1, 23),
        (25, 2, 0),
    ]
    assert rows(reports.hourly_activity(mart)) == [
        (1, 1, 1),
        (24, 1, 1),
        (25, 3, 0),
        (48, 1, 0),
        (743, 2, 0),
    ]
    assert rows(reports.build_hour_of_day_profile(mart, time_df)) == [
        (0, 4, 1),
        (22, 2, 0),
        (23, 2, 1),
    ]


def test_scorecards_and_fraud_rate_by_type(mart):
    assert rows(reports.scorecards(mart)) == [(8, 2, 2)]
    assert rows(reports.compute_fraud_rate_by_type(mart)) == [
        ("CASH_OUT", 3, 1, 1 / 3),
        ("TRANSFER", 5, 1, 0.2),
    ]


@pytest.mark.parametrize("day", [1, 2, 31])
def test_point_in_time_lookup_matches_rebuilt_account_dimension(mart, day):
    columns = (
        "origin_account",
        "total_transactions",
        "flagged_transactions",
        "total_amount_sent",
        "suspicious_rate",
    )
    expected_df = star.dim_accounts(mart.filter(f"step_hour <= {24 * day}"))
    assert bag(
        star.get_accounts_as_of(star.dim_accounts_history(mart), day), *columns
    ) == bag(expected_df, *columns)


def test_raw_table_profiling(boundary):
    assert rows(profiling.load_totals(boundary)) == [(12, 2)]
    assert rows(profiling.fraud_pct_by_type(boundary))[:2] == [
        ("CASH_OUT", 3, 1, 33.333),
        ("TRANSFER", 5, 1, 20.0),
    ]
    assert rows(profiling.find_top_repeat_senders(boundary)) == [
        ("M3", 3),
        ("C1", 2),
        ("C6", 2),
        ("C7", 2),
    ]
    assert rows(profiling.find_structuring_accounts(boundary)) == [("M3", 2)]
    assert rows(
        profiling.running_txn_count(boundary, limit=3), "nameOrig", "txn_number"
    ) == [
        ("C1", 1),
        ("C1", 2),
        ("C2", 1),
    ]


@pytest.mark.parametrize(("limit", "expected"), [(1, 1), (3, 3), (10, 4), (None, 4)])
def test_largest_txn_per_account_when_one_sender_has_all_top_amounts(
    spark, limit, expected
):
    payments = [make_payment(nameOrig="C1", amount=1000 + n) for n in range(600)] + [
        make_payment(nameOrig="C2", amount=5, type="TRANSFER"),
        make_payment(nameOrig="C2", amount=5, type=None),
        make_payment(nameOrig="C2", amount=None, type=None),
        make_payment(nameOrig=None, amount=5),
        make_payment(nameOrig="C3", amount=None),
    ]
    actual_rows = rows(
        profiling.largest_txn_per_account(make_raw_df(spark, payments), limit)
    )
    expected_rows = [
        ("C1", "TRANSFER", 1599),
        (None, "TRANSFER", 5),
        ("C2", None, 5),
        ("C3", "TRANSFER", None),
    ]
    assert (
        actual_rows == expected_rows[:expected]
        if limit
        else set(actual_rows) == set(expected_rows)
    )


def test_largest_txn_per_account_breaks_ties_beyond_initial_candidates(spark):
    payments = [make_payment(nameOrig=f"C{n:03d}") for n in reversed(range(400))]
    assert rows(
        profiling.largest_txn_per_account(make_raw_df(spark, payments), 2), "nameOrig"
    ) == [("C000",), ("C001",)]
