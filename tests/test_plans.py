"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from riskmill.operators import profiling, star
from riskmill.plans import extracts
from riskmill.plans.build import build_fact_and_dimensions
from riskmill.plans.landing import store_sample
from riskmill.queries import (
    builds,
    dashboard,
    estimates,
    evaluation,
    exploration,
    inputs,
    monitoring,
    quality,
    web,
)
from riskmill.sinks.clustered import read_cluster, write_clustered
from tests.support import (
    get_parquet_mtimes,
    make_payment,
    get_physical_plan,
    make_raw_df,
    count_file_scans,
)


def extract_read_schemas(df):
    return re.findall(r"ReadSchema: (.*)", get_physical_plan(df))


def test_scoring_pushes_down_type_filter_without_shuffles_or_python_udfs(
    spark, small_dir
):
    plan = get_physical_plan(star.fct_transactions(inputs.scored(spark, small_dir)))
    assert "In(type, [CASH_OUT,TRANSFER])" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_scan_prunes_unused_columns(spark, small_dir):
    assert extract_read_schemas(exploration.scan_type_and_amount(spark, small_dir)) == [
        "struct<type:string,amount:double>"
    ]


def test_report_prunes_columns_through_all_layers(spark, small_dir):
    report_df = dashboard.hourly_activity(spark, small_dir)
    assert extract_read_schemas(report_df) == [
        "struct<step:bigint,type:string,isFraud:bigint>"
    ]


def test_page_reports_prune_unused_nested_fields(spark, small_dir):
    (schema,) = extract_read_schemas(web.top_pages(spark, small_dir))
    assert "pagePath" in schema
    assert not re.search("pageTitle|hitNumber|visitor_id", schema)
    assert (
        "pageTitle"
        not in extract_read_schemas(web.flatten_session_hits(spark, small_dir))[0]
    )


@pytest.mark.parametrize(
    "query",
    [dashboard.top_accounts_by_flags, exploration.repeat_accounts, web.top_pages],
)
def test_top_n_queries_avoid_global_sort(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.star_cube,
        evaluation.rule_effectiveness,
        evaluation.threshold_cost_tradeoff,
        evaluation.tune_amount_and_threshold,
        quality.not_null_violations,
        quality.raw_column_profile,
    ],
)
def test_multi_metric_queries_use_one_scan_and_no_joins(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert len(extract_read_schemas(result_df)) == 1
    assert not re.search("Join|Cartesian", get_physical_plan(result_df))


def test_largest_txn_per_account_pushes_down_amount_filter(spark, small_dir):
    assert "GreaterThanOrEqual(amount," in get_physical_plan(
        exploration.largest_txn_per_account(spark, small_dir)
    )


def test_read_cluster_uses_partition_pruning(spark, boundary, tmp_path):
    write_clustered(boundary, str(tmp_path))
    plan = get_physical_plan(
        profiling.count_payments_of_type(read_cluster(spark, str(tmp_path), "TRANSFER"))
    )
    assert re.search(r"PartitionFilters: \[.*cluster_number#\d+L = 2", plan)


def test_sketches_coalesce_partitions_and_preserve_column_pruning(spark, small_dir):
    quantiles_df = estimates.approx_amount_quantiles(spark, small_dir)
    assert "Coalesce" in get_physical_plan(quantiles_df)
    assert extract_read_schemas(quantiles_df) == [
        "struct<type:string,amount:double,isFraud:bigint>"
    ]
    heavy_hitters_df = estimates.approx_heavy_accounts(spark, small_dir)
    assert extract_read_schemas(heavy_hitters_df) == [
        "struct<nameOrig:string,nameDest:string>"
    ]


def test_store_sample_caps_output_file_count(spark, tmp_path):
    max_tasks = 2 * max(8, spark.sparkContext.defaultParallelism)
    payments_df = make_raw_df(
        spark, [make_payment(amount=n) for n in range(10 * max_tasks)]
    )
    assert (
        store_sample(
            payments_df.repartition(3 * max_tasks), str(tmp_path), fraction=1
        ).count()
        == 10 * max_tasks
    )
    assert len(get_parquet_mtimes(tmp_path)) == max_tasks


@pytest.mark.parametrize(
    "query",
    [
        evaluation.amount_cutoff_curve,
        evaluation.signal_ranking,
        evaluation.balance_error_by_label,
    ],
)
def test_rank_statistics_reuse_single_scan(spark, small_dir, query):
    assert count_file_scans(query(spark, small_dir)) == 1


def test_dashboard_tiles_scan_fact_table_twice(boundary, tmp_path):
    star_schema = build_fact_and_dimensions(boundary, str(tmp_path))
    assert count_file_scans(extracts.dashboard_tiles(star_schema.fct_transactions)) == 2


def test_verify_star_does_not_rescan_raw_transactions(spark, small_dir):
    assert not any(
        "raw_transactions" in file
        for file in builds.verify_star(spark, small_dir).inputFiles()
    )


@pytest.mark.parametrize(
    "query", [exploration.running_txn_count, monitoring.balance_continuity_gaps]
)
def test_window_queries_scan_once_each_for_regular_and_skewed_keys(
    spark, small_dir, busy_from, query
):
    busy_from(20)
    assert count_file_scans(query(spark, small_dir)) == 2
