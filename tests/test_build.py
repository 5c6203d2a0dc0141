"""Test star schema builds, rebuilds, quality gates, failure recovery and downstream extracts."""

import pytest
from pyspark.sql import functions as F

from riskmill import Screen
from riskmill.operators import scoring, star
from riskmill.operators.quality import DataQualityError
from riskmill.plans import extracts
from riskmill.plans.build import (
    Star,
    Warehouse,
    build_and_check,
    build_fact_and_dimensions,
    compute_control_totals,
)
from riskmill.plans.catalog import register_star
from riskmill.sinks.table import Table
from riskmill.sources.dataset import get_raw_path, raw_transactions
from riskmill.sources.schemas import RAW_TRANSACTIONS
from tests.support import (
    BOUNDARY_PAYMENTS,
    bag,
    get_parquet_mtimes,
    make_feed_df,
    make_message,
    make_payment,
    make_raw_df,
    rows,
    stopping_before_publishing,
    write_parquet,
)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "star"


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, str(target))


@pytest.fixture
def source(tmp_path):
    write_parquet(
        tmp_path / "raw" / "first.parquet", BOUNDARY_PAYMENTS, RAW_TRANSACTIONS
    )
    return tmp_path / "raw"


def run_build_with_failing_fact_write(run_build):
    """Run a build with a task failure injected on one fact table row, and assert that it raises."""
    original_fact_fn = star.fct_transactions
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        failing_expr = F.expr("if(amount = 300000, raise_error('power cut'), amount)")
        patch.setattr(
            star,
            "fct_transactions",
            lambda mart_df: original_fact_fn(mart_df).withColumn(
                "amount", failing_expr
            ),
        )
        run_build()


def test_build_publishes_all_models_and_rebuild_overwrites_them(
    spark, source, target, warehouse
):
    assert (
        rows(build_and_check(spark, str(source), str(target)), "passed")
        == [(True,)] * 8
    )
    join_sql = """SELECT count(*), count_if(is_suspicious) FROM fct_transactions JOIN dim_time USING (step_hour)
                JOIN dim_accounts USING (origin_account) JOIN dim_transaction_types USING (transaction_type)"""
    assert rows(spark.sql(join_sql)) == [(8, 2)]
    build_and_check(spark, str(source), str(target), large_amount=10_000, threshold=1)
    assert rows(spark.sql(join_sql)) == [(8, 7)]
    assert bag(warehouse.mart.read()) == bag(spark.table("mart_suspicious_activity"))


def test_interrupted_build_resumes_without_rewriting_mart(
    spark, boundary, source, target, warehouse
):
    def resume_build():
        return build_and_check(spark, str(source), str(target), resume=True)

    run_build_with_failing_fact_write(
        lambda: build_and_check(spark, str(source), str(target))
    )
    assert not warehouse.fact.exists()
    mart_mtimes = get_parquet_mtimes(target / "mart_suspicious_activity")

    assert resume_build().count() == 8
    assert get_parquet_mtimes(target / "mart_suspicious_activity") == mart_mtimes
    assert bag(warehouse.fact.read()) == bag(
        star.fct_transactions(scoring.score_payments(boundary))
    )

    completed_mtimes = get_parquet_mtimes(target)
    resume_build()
    assert get_parquet_mtimes(target) == completed_mtimes


def test_resume_rebuilds_when_config_or_source_changes(
    spark, source, target, warehouse
):
    build_and_check(spark, str(source), str(target), resume=True)
    build_and_check(spark, str(source), str(target), threshold=3, resume=True)
    assert warehouse.fact.read().filter("is_suspicious").count() == 1
    write_parquet(source / "second.parquet", [make_payment()], RAW_TRANSACTIONS)
    build_and_check(spark, str(source), str(target), threshold=3, resume=True)
    assert warehouse.fact.read().count() == 9


def test_readers_get_the_last_complete_build(boundary, warehouse):
    warehouse.build(boundary)
    run_build_with_failing_fact_write(
        lambda: warehouse.build(boundary, Screen(threshold=0))
    )
    snapshot = warehouse.open(boundary)
    assert snapshot.mart_suspicious_activity.filter("is_suspicious").count() == 2
    assert snapshot.fct_transactions.filter("is_suspicious").count() == 2


def test_reporting_build_materializes_only_the_fact_table(boundary, target, warehouse):
    build_fact_and_dimensions(boundary, str(target), Screen(threshold=3))
    snapshot = warehouse.open(boundary)
    assert not warehouse.mart.exists()
    assert snapshot.fct_transactions.filter("is_suspicious").count() == 1
    assert bag(snapshot.fct_transactions) == bag(
        star.fct_transactions(snapshot.mart_suspicious_activity)
    )


def test_failed_staging_tests_preserve_last_successful_build(
    spark, boundary, target, warehouse
):
    invalid_df = make_raw_df(
        spark, [make_payment(amount=None), make_payment(amount=None, isFraud=2)]
    )
    status_columns = ("status", "failed_tests", "stored_rows")
    assert bag(warehouse.build_if_tests_pass(invalid_df), *status_columns) == {
        ("failed", 2, None): 1,
        ("skipped", 2, None): 6,
    }
    assert bag(warehouse.build_if_tests_pass(boundary), *status_columns) == {
        ("built", 0, None): 5,
        ("built", 0, 8): 2,
    }
    mtimes_before = get_parquet_mtimes(target)
    failed_build_statuses = bag(
        warehouse.build_if_tests_pass(invalid_df), *status_columns
    )
    assert failed_build_statuses == {
        ("failed", 2, None): 1,
        ("skipped", 2, None): 4,
        ("skipped", 2, 8): 2,
    }
    assert get_parquet_mtimes(target) == mtimes_before | get_parquet_mtimes(
        target / "test_log"
    )
    assert warehouse.test_log.read().filter("NOT passed").count() == 4


def test_rebuild_overwrites_quarantine_table(spark, warehouse):
    warehouse.build_with_quarantine(
        make_raw_df(spark, [make_payment(), make_payment(), make_payment(amount=None)])
    )
    counts = dict(
        rows(
            warehouse.build_with_quarantine(
                make_raw_df(spark, [make_payment(), make_payment(isFraud=2)])
            )
        )
    )
    assert set(counts.values()) == {1}
    assert rows(warehouse.quarantine.read(), "failed_tests") == [
        (["accepted_values(is_fraud)"],)
    ]


def test_require_tests_error_identifies_failed_test(spark, warehouse):
    with pytest.raises(
        DataQualityError, match=r"not_null of stg_transactions.amount \(1 rows\)"
    ):
        warehouse.build(make_raw_df(spark, [make_payment(amount=None)])).require_tests()


def test_dashboard_refresh_reflects_fact_table_and_rejects_unreconciled_tiles(
    spark, boundary, tmp_path, warehouse, monkeypatch
):
    dashboard = Table(spark, str(tmp_path / "dashboard"))
    extracts.refresh_dashboard(
        warehouse.build(boundary).fct_transactions, dashboard.path
    )
    warehouse.load_feed(make_feed_df(spark, [make_message(1)]), 744)
    extracts.refresh_dashboard(warehouse.fact.read(), dashboard.path)
    assert len(dashboard.version().folders) == 5

    original_tiles_fn = extracts.dashboard_tiles
    monkeypatch.setattr(
        extracts,
        "dashboard_tiles",
        lambda fact_df: original_tiles_fn(fact_df).filter("label != 'CASH_OUT'"),
    )
    with pytest.raises(DataQualityError, match="by_type"):
        extracts.refresh_dashboard(warehouse.fact.read(), dashboard.path)
    assert {txns for _, txns in rows(dashboard.read().groupBy("tile").sum("txns"))} == {
        9
    }


def test_inspect_star_writes_a_report_per_dimension(
    spark, boundary, tmp_path, warehouse
):
    extracts.inspect_star(warehouse.build(boundary), str(tmp_path))
    report_names = ("first_time_steps", "top_accounts_by_rate", "types_by_fraud_rate")
    assert [
        Table(spark, f"{tmp_path}/{name}").read().first()[0] for name in report_names
    ] == [1, "C2", "CASH_OUT"]


def test_triage_queues_are_partitioned_by_route_and_day(boundary, tmp_path):
    extracts.publish_triage_queues(scoring.score_payments(boundary), str(tmp_path))
    partitions = {file.parts[-3:-1] for file in get_parquet_mtimes(tmp_path)}
    assert partitions == {
        ("route=auto_action", "day_number=1"),
        ("route=review", "day_number=2"),
    }


def test_large_control_totals_reconcile_exactly_across_layers(spark):
    payments = [
        make_payment(nameOrig=f"C{n % 3}", amount=(10**14 + n * 7919) / 100)
        for n in range(900)
    ]
    totals = set()
    for num_partitions in (1, 7):
        raw_df = make_raw_df(spark, payments).repartition(num_partitions)
        mart_df = scoring.score_payments(raw_df)
        totals |= set(
            rows(
                compute_control_totals(
                    raw_df, Star.around(raw_df, mart_df, star.fct_transactions(mart_df))
                ),
                "total_amount",
            )
        )
    assert totals == {
        (None,),
        (float(sum(10**14 + n * 7919 for n in range(900))) / 100,),
    }


def test_retried_incremental_load_matches_full_rebuild(spark, boundary, warehouse):
    messages = [
        make_message(1, nameOrig="C77"),
        make_message(2, 745, type="PAYMENT"),
        make_message(3, 745, step=1),
    ]
    feed_df = make_feed_df(
        spark, [*messages, make_message(1, nameOrig="C77"), make_message(4, 746)]
    )
    warehouse.build(boundary)
    with stopping_before_publishing(warehouse.fact):
        warehouse.load_feed(feed_df, 745)
    assert [
        model_df.count() for model_df in warehouse.open(boundary).models().values()
    ] == [12, 8, 8, 8, 7, 5, 5]

    assert [warehouse.load_feed(feed_df, 745) for _ in range(2)] == [True, False]
    all_payments_df = make_raw_df(spark, [*BOUNDARY_PAYMENTS, *messages])
    mart_df = scoring.score_payments(all_payments_df)
    loaded_star = warehouse.open(boundary)
    rebuilt_star = Star.around(all_payments_df, mart_df, star.fct_transactions(mart_df))
    assert list(map(bag, loaded_star.models().values())) == list(
        map(bag, rebuilt_star.models().values())
    )
    assert rows(
        spark.sql(
            "SELECT count(*) FROM fct_transactions JOIN dim_time USING (step_hour)"
        )
    ) == [(10,)]
    loaded_star.require_tests()


def test_referential_integrity_violation_fails_gated_build_and_feed_load(
    spark, boundary, warehouse, monkeypatch
):
    warehouse.build_if_tests_pass(boundary)
    assert rows(warehouse.test_log.read(), "passed") == [(True,)] * 8
    published_before = warehouse.published()
    original_fact_fn = star.fct_transactions
    monkeypatch.setattr(
        star,
        "fct_transactions",
        lambda mart_df: original_fact_fn(mart_df).replace("C1", "stranger"),
    )

    assert (
        dict(rows(warehouse.build_if_tests_pass(boundary), "model", "status"))[
            "fct_transactions"
        ]
        == "failed"
    )
    with pytest.raises(DataQualityError, match="origin_account"):
        warehouse.load_feed(make_feed_df(spark, [make_message(1)]), 744)
    assert warehouse.published() == published_before
    failed_tests = rows(
        warehouse.test_log.read().filter("NOT passed"),
        "load",
        "column_name",
        "failures",
    )
    assert sorted(failed_tests) == [
        ("build", "origin_account", 2),
        ("feed through hour 744", "origin_account", 1),
    ]


@pytest.mark.parametrize("build", [Warehouse.build, Warehouse.build_with_quarantine])
def test_new_session_reads_last_published_star_from_catalog(
    spark, awkward_dir, tmp_path, build
):
    warehouse = Warehouse(spark, str(tmp_path / "the team's star"))
    raw_df = raw_transactions(spark, awkward_dir)
    database = f"star_of_{build.__name__}"
    build(warehouse, raw_df)
    register_star(warehouse, get_raw_path(awkward_dir), database)
    warehouse.load_feed(
        make_feed_df(spark, [make_message(1), make_message(2, amount=None)]), 744
    )
    with stopping_before_publishing(warehouse.fact):
        warehouse.build(raw_df, Screen(threshold=0))
    register_star(warehouse, get_raw_path(awkward_dir), database)

    reader_session = spark.newSession()
    for name, model_df in warehouse.open(raw_df).models().items():
        catalog_df = reader_session.table(f"{database}.{name}")
        assert (catalog_df.dtypes, bag(catalog_df)) == (model_df.dtypes, bag(model_df))
