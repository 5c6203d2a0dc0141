"""Tests for scan counts in builds and loads, and that shared scans preserve results. All payments are synthetic."""

from dataclasses import replace

import pytest

from riskmill.operators import quality, scoring, star
from riskmill.plans.build import Star, Warehouse
from riskmill.queries import loads
from tests.support import (
    BOUNDARY_PAYMENTS,
    bag,
    counting_reads,
    get_parquet_mtimes,
    make_feed_df,
    make_message,
    make_payment,
    make_raw_df,
    rows,
)

EDGE_CASE_PAYMENTS = 2 * [
    *BOUNDARY_PAYMENTS,
    *[
        make_payment(**{column: None})
        for column in ("step", "type", "amount", "nameOrig", "isFraud")
    ],
    *[make_payment(nameOrig=name) for name in ("", "c1", "C1 ")],
    make_payment(type="", isFraud=None),
    make_payment(step=99, isFraud=2),
]


def build_star_schema(raw_df):
    mart_df = scoring.score_payments(raw_df)
    return Star.around(raw_df, mart_df, star.fct_transactions(mart_df))


def test_post_load_counts_scan_staging_mart_and_fact_once(
    spark, boundary, empty_dir, monkeypatch
):
    mart_df = scoring.score_payments(boundary)
    tables, read_counters = zip(
        *map(counting_reads, (boundary, mart_df, star.fct_transactions(mart_df)))
    )
    monkeypatch.setattr(Warehouse, "open", lambda warehouse, raw: Star.around(*tables))
    assert rows(loads.load_feed_into_star(spark, empty_dir)) == [
        (load, 0, 12, 7, 5, 8, 5, 8) for load in range(3)
    ]
    assert [counter.value for counter in read_counters] == [3 * 12, 3 * 8, 3 * 8]


@pytest.mark.parametrize("payments", [EDGE_CASE_PAYMENTS, []], ids=["odd", "empty"])
def test_dimensions_from_hourly_counts_match_row_level_dimensions(spark, payments):
    baseline_star = build_star_schema(make_raw_df(spark, payments))
    aggregated_star = baseline_star.with_counts(
        star.hourly_counts(baseline_star.stg_transactions)
    )
    for actual, expected in zip(
        aggregated_star.dimensions().values(), baseline_star.dimensions().values()
    ):
        assert (actual.dtypes, bag(actual)) == (expected.dtypes, bag(expected))


@pytest.mark.parametrize("payments", [EDGE_CASE_PAYMENTS, []], ids=["odd", "empty"])
def test_null_and_orphan_keys_are_counted_in_fact_but_not_in_join(spark, payments):
    baseline_star = build_star_schema(make_raw_df(spark, payments))
    broken_star = replace(
        baseline_star,
        fct_transactions=baseline_star.fct_transactions.replace("CASH_OUT", "REFUND"),
        dim_time=baseline_star.dim_time.filter("NOT step_hour <=> 48"),
        dim_accounts=baseline_star.dim_accounts.replace("c4", "stranger"),
    )
    joined_df = broken_star.fct_transactions
    for join_key, dim_df in broken_star.dimensions().items():
        joined_df = joined_df.join(dim_df.select(join_key), join_key)
    models = (
        broken_star.stg_transactions,
        broken_star.dim_time,
        broken_star.dim_transaction_types,
        broken_star.fct_transactions,
    )
    expected = [
        model.count() for model in (*models, broken_star.dim_accounts, joined_df)
    ]
    assert loads._count_rows(spark.range(3), broken_star) == [3, *expected]


@pytest.mark.parametrize(
    ("payments", "defective"), [(EDGE_CASE_PAYMENTS, 10), ([], 0)], ids=["odd", "empty"]
)
def test_build_with_quarantine_scans_source_three_times(
    spark, tmp_path, payments, defective
):
    raw_df, read_counter = counting_reads(make_raw_df(spark, payments))
    warehouse = Warehouse(spark, str(tmp_path))
    counts = rows(warehouse.build_with_quarantine(raw_df))
    assert read_counter.value == 3 * len(payments)
    published = warehouse.open(make_raw_df(spark, payments)).models()
    assert counts == [
        ("quarantine", defective),
        *[(name, model.count()) for name, model in published.items()],
    ]


@pytest.mark.parametrize("payments", [EDGE_CASE_PAYMENTS, []], ids=["odd", "empty"])
def test_quality_report_from_hourly_counts_matches_row_level_report(spark, payments):
    star_schema = build_star_schema(make_raw_df(spark, payments))
    orphan_df = build_star_schema(
        make_raw_df(spark, [make_payment(step=500, nameOrig="stranger")])
    ).fct_transactions
    star_schema = replace(
        star_schema,
        fct_transactions=star_schema.fct_transactions.union(
            orphan_df.replace("TRANSFER", "REFUND")
        ),
    )
    report = bag(
        star_schema.test_report(
            star.hourly_counts(star_schema.stg_transactions, *quality.defect_counts())
        )
    )
    assert report == bag(star_schema.test_report())
    assert sum(not passed for *_, passed in report) == (8 if payments else 3)


def test_load_reports_oversized_labels_without_overflow(spark, boundary, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(boundary)
    assert warehouse.load_feed(
        make_feed_df(spark, [make_message(n, isFraud=2**62) for n in range(3)]), 744
    )
    assert rows(
        warehouse.test_log.read().filter("NOT passed"), "column_name", "failures"
    ) == [("is_fraud", 3)]


def test_load_scans_feed_once_and_deduplicates_messages(spark, boundary, tmp_path):
    messages = 2 * [
        make_message(1),
        make_message(2),
        make_message(3, step=None),
        make_message(4, nameOrig=None),
        make_message(5, type=""),
    ]
    feed_df, read_counter = counting_reads(make_feed_df(spark, messages))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build_with_quarantine(boundary)
    assert warehouse.load_feed(feed_df, 744)
    mtimes_after_load = get_parquet_mtimes(tmp_path)
    assert not warehouse.load_feed(feed_df, 744)
    assert (read_counter.value, get_parquet_mtimes(tmp_path)) == (
        len(messages),
        mtimes_after_load,
    )

    assert warehouse.load_feed(feed_df, 745)
    assert bag(warehouse.arrivals.read(), "step") == {(744,): 2, (None,): 1}
    assert bag(warehouse.quarantine.read(), "nameOrig", "type") == {
        (None, "TRANSFER"): 1,
        ("C1", ""): 1,
    }
