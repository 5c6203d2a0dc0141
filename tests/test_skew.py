"""Tests that splitting hot keys redistributes work without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskmill.operators import ordering, skew
from riskmill.operators.grids import create_report_df
from riskmill.operators.skew import LANE, HotKeys, skew_join
from tests.support import bag, rows


@pytest.fixture(params=[0, 40], ids=["no flood", "flood of copies"])
def events(request, spark, busy_from):
    """Return events with two hot keys (one null) and many rare keys, with or without a heavily duplicated row."""
    busy_from(20)
    choose = random.Random(3).choice
    values = [None, -1e300, -7.5, -0.0, 0.0, 1e-9, 1.0, 1.001, 250.0, 1e300]
    keys = ["busy", None] * 30 + [f"rare{n}" for n in range(40)]
    records = [
        (choose(keys), choose([None, *range(-2, 9)]), choose(values))
        for _ in range(500)
    ]
    return create_report_df(
        spark,
        records + [("busy", 3, 1.0)] * request.param,
        "key string, time long, value double",
    )


def test_hot_key_is_detected_and_salted_evenly(spark):
    skewed_df = spark.range(240_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, -1, id) AS key")
    )
    hot_keys = HotKeys.find(skewed_df, ["key"])
    assert rows(skewed_df.filter(hot_keys.contain(["key"])).distinct()) == [(-1,)]
    assert rows(
        hot_keys.spread(skewed_df, ["key"])
        .groupBy("key", LANE)
        .count()
        .agg(F.max("count"))
    ) == [(10_000,)]


def test_salt_count_scales_with_key_frequency(spark):
    skewed_df = spark.range(2_000_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 40 = 1, -2, id)) AS key"
    )
    replicated_df = HotKeys.find(skewed_df, ["key"]).replicate(
        spark.range(-2, 1).toDF("key"), ["key"]
    )
    assert bag(replicated_df, "key") == {(-1,): 8, (-2,): 1, (0,): 1}


def test_uniform_data_has_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(200_000), ["id"])


def test_hot_key_count_is_bounded_by_shuffle_partitions(spark, busy_from):
    busy_from(20)
    df = spark.range(5000).selectExpr("id % 100 AS key")
    assert len(HotKeys.find(df, ["key"]).hashes) == 4 * skew.get_shuffle_partitions(df)


def test_number_rows_distributes_similar_amounts_in_one_hour_across_tasks(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "'busy' AS key", "1L AS time", "9000 + id / 1000 AS value"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbered_df = ordering.number_rows(
        session.createDataFrame(skewed_df.toArrow()), "key", ["time", "value"], "n"
    )
    actual = rows(numbered_df, "value", "n", F.spark_partition_id())
    assert [n for _, n, _ in sorted(actual)] == list(range(1, 100_001))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 25_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, events, how):
    lookup_df = create_report_df(
        spark,
        [("busy", 1), ("rare1", 2), (None, 3), ("unused", 4)],
        "key string, extra long",
    )
    assert bag(skew_join(events, lookup_df, ["key"], how)) == bag(
        events.join(lookup_df, "key", how)
    )


def test_skew_join_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_row_numbers_match_native_window(events):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "value"))
    assert bag(ordering.number_rows(events, "key", ["time", "value"], "n")) == bag(
        events.withColumn("n", row_number)
    )


def test_previous_rows_match_native_window(events):
    previous_row = F.lag(F.struct("value", "time")).over(
        Window.partitionBy("key").orderBy("value", "time")
    )
    actual_df = ordering.with_previous_row(events, "key", ["value"], ["time"], "before")
    assert bag(actual_df) == bag(events.select("key", "value", "time", previous_row))


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_native_window(events, descending):
    counts_df = events.groupBy(*events.columns).agg(F.count("*").alias("n"))
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(
        *map(F.desc if descending else F.asc, ["time", "value"])
    )
    actual_df = ordering.with_running_totals(
        counts_df, ["key"], ["time", "value"], {"so_far": "n"}, {"all": "n"}, descending
    )
    assert bag(actual_df) == bag(
        counts_df.select(
            "*", F.sum("n").over(running_window), F.sum("n").over(key_window)
        )
    )


def test_trailing_aggregates_match_native_window(events):
    valid_df = events.dropna(subset=["key", "time"])
    window = Window.partitionBy("key").orderBy("time")
    aggregates = {
        "n": ordering.TrailingAggregate(F.sum, F.lit(1), start=-2),
        "top": ordering.TrailingAggregate(F.max, F.col("value"), end=-1),
    }
    expected_df = valid_df.select(
        "*",
        F.count("*").over(window.rangeBetween(-2, 0)),
        F.max("value").over(window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    assert bag(
        ordering.with_trailing_aggregates(valid_df, ["key"], "time", aggregates)
    ) == bag(expected_df)


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    repeated_df = ordering.repeat_rows(
        create_report_df(spark, [(3_000_001,)], "copies long"), "copies", "copy"
    )
    partition_stats = (
        repeated_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("copy"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 3_000_001 * 3_000_002 // 2
    assert max(row[1] for row in partition_stats) < 1_000_000


def test_preaggregate_duplicates_preserves_counts_and_reduces_skew(spark):
    skewed_df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "string(NULL) AS note"
    )
    aggregated_df = skew.preaggregate_duplicates(skewed_df)
    assert bag(aggregated_df.groupBy("key", "note").sum("copies")) == bag(
        skewed_df.groupBy("key", "note").count()
    )
    assert aggregated_df.filter("key IS NULL").count() <= 10
