"""Test column expressions on edge cases and boundary values."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskmill import functions as fn
from riskmill.operators.grids import create_report_df
from tests.support import rows


def evaluate_expression(spark, data_type, values, expression):
    input_df = create_report_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(rows(input_df, "x", expression))


def test_safe_cast_parses_integers_strictly(spark):
    valid = {
        "42": 42,
        " +7 ": 7,
        "-0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    # Synthetic, deliberately invalid numbers.
    invalid = [
        "not_a_number",
        "",
        " ",
        "7.5",
        "7.0",
        "1e2",
        "0x1F",
        "７",
        "7\t",
        "7\n",
        "1 2",
        str(2**63),
        "+",
        None,
    ]
    assert evaluate_expression(
        spark, "string", [*valid, *invalid], fn.safe_cast("x")
    ) == valid | dict.fromkeys(invalid)


def test_safe_cast_accepts_only_finite_doubles(spark):
    valid = {
        "2.500000000E6": 2.5e6,
        " -.5 ": -0.5,
        "7.": 7.0,
        "+1e-2": 0.01,
        "1e-999": 0.0,
    }
    # Synthetic, deliberately invalid numbers.
    invalid = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        ".",
        "1e",
        "1,5",
        "9" * 5000 + "x",
        None,
    ]
    assert evaluate_expression(
        spark, "string", [*valid, *invalid], fn.safe_cast("x", "double")
    ) == valid | dict.fromkeys(invalid)


def test_safe_cast_rejects_unsupported_target_type():
    with pytest.raises(ValueError, match="date"):
        fn.safe_cast("x", "date")


def test_account_type_requires_exact_prefix_match(spark):
    expected = {"C1": "customer", "M1": "merchant"} | dict.fromkeys(
        ["c1", " C1", "Ｃ1", "", None], "unknown"
    )
    assert (
        evaluate_expression(spark, "string", expected, fn.account_type("x")) == expected
    )


def test_relative_time_rolls_over_after_hour_24_and_truncates_below_hour_1(spark):
    expected = {
        1: [1, 0],
        24: [1, 23],
        25: [2, 0],
        743: [31, 22],
        0: [1, -1],
        -23: [0, 0],
        None: [None, None],
    }
    assert (
        evaluate_expression(
            spark, "long", expected, F.array(*fn.relative_time("x").values())
        )
        == expected
    )


def test_window_starts_returns_all_sliding_windows_containing_the_hour(spark):
    starts_by_step = evaluate_expression(
        spark, "long", range(-30, 31), fn.window_starts("x", length=24, slide=6)
    )
    for step, actual in starts_by_step.items():
        assert sorted(actual) == [
            start for start in range(-59, 60, 6) if start <= step <= start + 23
        ]


def test_window_length_must_be_a_multiple_of_slide():
    with pytest.raises(ValueError):
        fn.window_starts("x", length=24, slide=7)


@pytest.mark.parametrize("places", [3, 4])
def test_ratios_round_exact_halves_away_from_zero(spark, places):
    pairs = [
        (a, b)
        for b in (1, 3, 16, 400, 2000, 20000, 10**12)
        for a in (*range(-205, 206), b - 1, b)
    ]
    quotients_df = create_report_df(spark, pairs, "a long, b long").withColumn(
        "q", fn.rounded_ratio("a", "b", places)
    )
    for a, b, quotient in rows(quotients_df):
        scaled_magnitude = math.floor(Fraction(abs(a), b) * 10**places + Fraction(1, 2))
        assert quotient == math.copysign(scaled_magnitude, a) / 10**places


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(1, 100_001, numPartitions=partitions).select(
        (F.col("id") * 7 / 100).alias("x")
    )
    assert rows(amounts_df.agg(fn.money_sum("x"))) == [(350003500.0,)]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([0.001, 0.002], 0.003), ([1e40, 1e40], 2e40), ([None], None)],
)
def test_money_sum_preserves_fractional_cents_and_large_amounts(spark, amounts, total):
    input_df = create_report_df(spark, [(amount,) for amount in amounts], "x double")
    assert input_df.agg(fn.money_sum("x")).first()[0] == pytest.approx(total)


def test_row_hash_distinguishes_null_positions(spark):
    swapped_nulls_df = create_report_df(spark, [(1, None), (None, 1)], "a long, b long")
    assert len(set(rows(swapped_nulls_df, fn.row_hash(["a", "b"])))) == 2
