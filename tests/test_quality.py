"""Test that each data quality check fails on the defect it targets and on no others."""

import re

import pytest

from riskmill.operators import quality, scoring
from riskmill.plans.build import Star
from tests.support import BOUNDARY_PAYMENTS, bag, make_payment, make_raw_df, rows


def failures(report_df):
    failed_tests = rows(
        report_df.filter("NOT passed"), "column_name", "test", "failures"
    )
    return {(column, test): count for column, test, count in failed_tests}


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"amount": None}, {("amount", "not_null"): 1}),
        ({"type": None}, {("transaction_type", "not_null"): 1}),
        ({"type": "REFUND"}, {("transaction_type", "accepted_values"): 1}),
        ({"type": ""}, {("transaction_type", "accepted_values"): 1}),
        ({"isFraud": 2}, {("is_fraud", "accepted_values"): 1}),
        ({"nameOrig": None}, {("origin_account", "not_null"): 1}),
        ({"isFraud": None, "nameOrig": "", "nameDest": None, "step": None}, {}),
    ],
)
def test_one_defect_fails_one_staging_test(spark, change, expected):
    staged_df = scoring.stg_transactions(
        make_raw_df(spark, [*BOUNDARY_PAYMENTS, make_payment(**change)])
    )
    assert failures(quality.staging_report(staged_df)) == expected


@pytest.mark.parametrize(
    ("key", "removed", "orphans"),
    [
        ("transaction_type", "CASH_OUT", 3),
        ("origin_account", "C1", 2),
        ("step_hour", 25, 3),
    ],
)
def test_missing_dimension_row_produces_orphan_fact_rows(
    boundary, busy_from, key, removed, orphans
):
    busy_from(2)
    mart_df = scoring.score_payments(boundary)
    dimensions = Star.around(boundary, mart_df, mart_df).dimensions()
    dimensions[key] = dimensions[key].filter(dimensions[key][key] != removed)
    assert failures(quality.relationship_report(mart_df, dimensions)) == {
        (key, "relationships"): orphans
    }
    assert rows(quality.find_orphan_keys(mart_df, dimensions)) == [
        (key, str(removed), orphans)
    ]
    assert bag(quality.check_relationships(mart_df, key, dimensions[key], key)) == bag(
        mart_df.filter(mart_df[key] == removed)
    )


def test_find_orphan_keys_aggregates_before_join_even_for_small_dimension(spark):
    fact_df = make_raw_df(
        spark,
        [
            make_payment(nameOrig=account)
            for account in ("C1", "C1", "C7", "C7", "", None)
        ],
    )
    dimension_df = make_raw_df(
        spark, [make_payment(nameOrig=account) for account in ("C1", "C1", None)]
    )
    orphans_df = quality.find_orphan_keys(fact_df, {"nameOrig": dimension_df})
    assert sorted(rows(orphans_df, "missing_value", "orphan_rows")) == [
        ("", 1),
        ("C7", 2),
    ]
    plan = orphans_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall("Join|Aggregate", plan) == ["Join", "Aggregate"]


def test_relationship_check_ignores_null_child_and_parent_keys(spark):
    child_df = make_raw_df(
        spark, [make_payment(nameOrig=None), make_payment(nameOrig="C7")]
    )
    parent_df = make_raw_df(spark, [make_payment(nameDest=None)])
    assert rows(
        quality.check_relationships(child_df, "nameOrig", parent_df, "nameDest"),
        "nameOrig",
    ) == [("C7",)]


def test_individual_checks_return_failing_rows(spark):
    raw_df = make_raw_df(
        spark, [make_payment(isFraud=label) for label in (0, 1, 2, 2, None)]
    )
    assert rows(quality.check_not_null(raw_df, "isFraud"), "isFraud") == [(None,)]
    assert rows(
        quality.check_accepted_values(raw_df, "isFraud", [0, 1]), "isFraud"
    ) == [(2,), (2,)]


def test_rejected_row_is_unchanged_and_lists_all_failed_tests(spark):
    invalid_payment = make_payment(amount=None, type="REFUND", isFraud=2)
    valid_df, rejected_df = quality.split_by_staging_tests(
        make_raw_df(spark, [make_payment(isFraud=None), invalid_payment])
    )
    assert rows(valid_df, "isFraud") == [(None,)]
    expected_failures = [
        "not_null(amount)",
        "accepted_values(transaction_type)",
        "accepted_values(is_fraud)",
    ]
    assert [row.asDict() for row in rejected_df.collect()] == [
        invalid_payment | {"failed_tests": expected_failures}
    ]
