"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from riskmill.operators import sketches
from riskmill.queries import inputs
from tests.support import rows


@pytest.fixture(scope="module", params=["awkward", "large"])
def staged(request, spark, awkward_dir):
    """Return edge-case rows, or synthetic data whose account and amount cardinality far exceeds sketch capacity."""
    if request.param == "awkward":
        return inputs.staged(spark, awkward_dir)
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id % 300 + if(id % 300 > 200, 500, 0) AS step_hour",
        "'TRANSFER' AS transaction_type",
        "exp(pmod(hash(id), 100000) / 7000) AS amount",
        "CASE WHEN id % 3 = 0 THEN 'C0' WHEN id % 1500 IN (1, 2, 4) THEN 'just heavy' "
        "WHEN id % 1005 = 5 THEN 'too light' ELSE concat('C', id) END AS origin_account",
        "if(id % 100 = 0, NULL, concat('M', id % 70000)) AS dest_account",
        "bigint(id % 40 = 0) AS is_fraud",
    )


def test_distinct_account_estimates_are_within_error_bounds(staged):
    pairs_by_day = defaultdict(list)
    dated_df = staged.dropna(subset=["step_hour"])
    for step, sender, receiver in rows(
        dated_df, "step_hour", "origin_account", "dest_account"
    ):
        pairs_by_day[int((step - 1) / 24) + 1].append((sender, receiver))

    def count_distinct(side, start, end):
        return len(
            {
                pair[side]
                for day in range(start, end + 1)
                for pair in pairs_by_day.get(day, [])
            }
            - {None}
        )

    estimates = rows(sketches.estimate_distinct_accounts_by_day(staged))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(pairs)) for day, pairs in pairs_by_day.items()
    )
    for day, _, *estimated in estimates:
        exact = [
            count_distinct(0, day, day),
            count_distinct(1, day, day),
            count_distinct(0, day - 6, day),
        ]
        assert estimated == pytest.approx(exact, rel=0.025)


def test_amount_quantiles_are_within_rank_error_bounds(staged):
    amounts_by_group = defaultdict(list)
    valid_df = staged.filter("is_fraud IN (0, 1) AND amount IS NOT NULL")
    for *group, amount in rows(valid_df, "transaction_type", "is_fraud", "amount"):
        amounts_by_group[tuple(group)].append(amount)
    estimates = rows(sketches.estimate_amount_quantiles(staged))
    assert len(estimates) == 5 * len(amounts_by_group)
    for *group, percentile, txns, amount in estimates:
        amounts = sorted(amounts_by_group[tuple(group)])
        assert txns == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) <= (percentile / 100 + 0.001) * txns + 1
        assert bisect_right(amounts, amount) >= (percentile / 100 - 0.001) * txns - 1


def test_heavy_hitter_accounts_are_within_error_bounds(staged):
    payments = rows(staged, "origin_account", "dest_account")
    exact = Counter(
        key
        for pair in payments
        for key in zip(("sender", "receiver"), pair)
        if key[1] is not None
    )
    estimates = {
        (side, account): txns
        for side, account, txns in rows(sketches.find_heavy_hitter_accounts(staged))
    }
    assert {key for key, txns in exact.items() if txns >= 0.002 * len(payments)} <= set(
        estimates
    )
    for key, txns in estimates.items():
        assert exact[key] >= 0.001 * len(payments)
        assert abs(txns - exact[key]) <= 0.0005 * len(payments)
