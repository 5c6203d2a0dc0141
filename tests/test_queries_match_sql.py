"""Test that every catalog query with reference SQL returns the same result as that SQL in DuckDB."""

import re
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskmill.operators import skew
from riskmill.queries.catalog import discover_queries
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Run the queries concurrently, since a single query leaves most cores idle on data this small.

    For awkward_dir, lower the skew threshold so the high-volume sender and duplicated payment trigger skew handling.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, rows(result_df)

    with pytest.MonkeyPatch.context() as patch:
        if request.param == "awkward_dir":
            patch.setattr(skew, "BUSY_ROWS", 15)
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                name: pool.submit(run_query, query)
                for name, (query, _) in QUERIES_WITH_SQL.items()
            }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, outcomes):
    data_dir, futures = outcomes
    result_df, actual = futures[name].result()
    expected_columns, expected = run_sql(data_dir, QUERIES_WITH_SQL[name][1])
    assert result_df.columns == expected_columns
    assert_same_rows(actual, expected)


def test_queries_avoid_cross_joins_nested_loops_and_python_udfs(outcomes):
    _, futures = outcomes
    slow_operator_pattern = re.compile("Cartesian|NestedLoop|EvalPython")
    assert [
        name
        for name, future in futures.items()
        if slow_operator_pattern.search(get_physical_plan(future.result()[0]))
    ] == []
