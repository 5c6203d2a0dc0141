"""Property-based tests of invariants that must hold for any input, using synthetic payments and accounts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill import Screen
from riskmill.domain import FRAUD_TYPES
from riskmill.operators import evaluation, profiling, reports, scoring, star
from riskmill.sources.dataset import raw_transactions
from tests.support import bag, make_raw_df, rows

_MONEY = st.sampled_from([None, 0.0, -0.0, 200_000.0]) | st.integers(-100, 10**9).map(
    lambda cents: cents / 100
)
_ACCOUNT = st.none() | st.text("CM1 é", max_size=2)
_LABEL = st.sampled_from([0, 1, 2, None])
PAYMENTS = st.lists(
    st.fixed_dictionaries(
        {
            "step": st.none() | st.integers(-30, 800),
            "type": st.sampled_from(
                [*FRAUD_TYPES, *FRAUD_TYPES, "DEBIT", "transfer", None]
            ),
            **dict.fromkeys(
                (
                    "amount",
                    "oldbalanceOrg",
                    "newbalanceOrig",
                    "oldbalanceDest",
                    "newbalanceDest",
                ),
                _MONEY,
            ),
            **dict.fromkeys(("nameOrig", "nameDest"), _ACCOUNT),
            **dict.fromkeys(("isFraud", "isFlaggedFraud"), _LABEL),
        }
    ),
    min_size=10,
    max_size=40,
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(PAYMENTS, st.builds(Screen, st.sampled_from([0.01, 200_000]), st.integers(0, 4)))
def test_risk_score_equals_number_of_triggered_rules(spark, payments, screen):
    def compute_expected_score(payment):
        amount = payment["amount"] or 0
        has_zero_dest_balances = (
            payment["oldbalanceDest"] == payment["newbalanceDest"] == 0
        )
        return (
            has_zero_dest_balances
            + (payment["newbalanceOrig"] == 0 and amount > 0)
            + (amount >= screen.large_amount)
        )

    expected_scores = [
        compute_expected_score(payment)
        for payment in payments
        if payment["type"] in FRAUD_TYPES
    ]
    scored_df = scoring.score_payments(make_raw_df(spark, payments), screen)
    assert rows(scored_df, "risk_score", "is_suspicious") == [
        (score, score >= screen.threshold) for score in expected_scores
    ]


@few_examples
@given(PAYMENTS)
def test_threshold_sweep_is_monotonic_and_preserves_total_count(spark, payments):
    labelled_count = sum(
        payment["type"] in FRAUD_TYPES and payment["isFraud"] in (0, 1)
        for payment in payments
    )
    sweep = sorted(
        evaluation.threshold_sweep(
            scoring.score_payments(make_raw_df(spark, payments)), range(5)
        ).collect()
    )
    assert [row.tp + row.fp + row.fn + row.tn for row in sweep] == [labelled_count] * 5
    assert all(
        low.tp >= high.tp and low.fp >= high.fp for low, high in zip(sweep, sweep[1:])
    )


@few_examples
@given(PAYMENTS)
def test_dimension_joins_preserve_row_count_for_non_null_keys(spark, payments):
    raw_df = make_raw_df(spark, payments)
    staged_df = scoring.stg_transactions(raw_df)
    fact_df = star.fct_transactions(scoring.score_payments(raw_df))
    in_scope = [payment for payment in payments if payment["type"] in FRAUD_TYPES]
    by_type = reports.compute_type_volume_with_rate(
        fact_df, star.dim_transaction_types(staged_df)
    ).collect()
    by_hour = reports.build_hour_of_day_profile(
        fact_df, star.dim_time(staged_df)
    ).collect()
    assert sum(row.txns for row in by_type) == len(in_scope)
    assert sum(row.txns for row in by_hour) == sum(
        payment["step"] is not None for payment in in_scope
    )


@pytest.mark.parametrize(
    "result",
    [
        lambda raw_df: star.dim_accounts(scoring.score_payments(raw_df)),
        lambda raw_df: reports.top_accounts_by_rate(
            star.dim_accounts(scoring.score_payments(raw_df))
        ),
        profiling.largest_txn_per_account,
        profiling.running_txn_count,
    ],
    ids=["totals", "top list", "largest payments", "numbering"],
)
def test_results_are_independent_of_input_partitioning(spark, awkward_dir, result):
    raw_df = raw_transactions(spark, awkward_dir)
    assert bag(result(raw_df.repartition(7))) == bag(result(raw_df))
