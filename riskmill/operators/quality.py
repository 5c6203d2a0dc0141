"""Data quality tests: row-level constraints, queries for failing rows, and summary reports.

There is deliberately no uniqueness test, because transactions have no primary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.domain import LABELS, TRANSACTION_TYPES
from riskmill.operators.scoring import STAGING_COLUMN_MAP, stg_transactions
from riskmill.operators.skew import skew_join


class DataQualityError(Exception):
    """Raised when a failed data quality check prevents a job from publishing."""


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null. Empty strings pass."""

    column: str
    name: ClassVar[str] = "not_null"

    def broken(self) -> Column:
        """Return a non-null boolean column that is true for failing rows."""
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Require a column's value to be in ``values``. Nulls pass; use ``NotNull`` to reject them."""

    column: str
    values: tuple
    name: ClassVar[str] = "accepted_values"

    def broken(self) -> Column:
        """Return a non-null boolean column that is true for failing rows."""
        return F.col(self.column).isin(*self.values).eqNullSafe(False)


RowTest = NotNull | AcceptedValues

# Tests for staged transactions, keyed by the defect each one detects.
STAGING_TESTS: dict[str, RowTest] = {
    "null_amount": NotNull("amount"),
    "null_type": NotNull("transaction_type"),
    "null_origin": NotNull("origin_account"),
    "bad_type": AcceptedValues("transaction_type", TRANSACTION_TYPES),
    "bad_label": AcceptedValues("is_fraud", LABELS),
}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(NotNull(column).broken())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return rows where ``column`` is neither null nor in ``values``."""
    return df.filter(AcceptedValues(column, tuple(values)).broken())


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent row."""
    keys = parent.select(F.col(parent_key).alias(foreign_key)).distinct()
    return skew_join(
        child.dropna(subset=[foreign_key]), keys, [foreign_key], "left_anti"
    ).select(child.columns)


def find_violations(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return each row once per failed test, with the tested ``column_name`` first. Uses a single scan."""
    conditions = [test.broken() for test in tests]
    failed_columns = F.array_compact(
        F.array(
            *[F.when(failed, test.column) for failed, test in zip(conditions, tests)]
        )
    )
    return df.filter(reduce(or_, conditions)).select(
        F.explode(failed_columns).alias("column_name"), "*"
    )


def fails_any_staging_test() -> Column:
    """Return a predicate matching staged rows that fail any test."""
    return reduce(or_, [test.broken() for test in STAGING_TESTS.values()])


def defect_counts() -> list[Column]:
    """Return aggregate expressions that count the failures of each staging test."""
    return [
        F.count_if(test.broken()).alias(defect)
        for defect, test in STAGING_TESTS.items()
    ]


def split_by_staging_tests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those passing every staging test and rejected rows with a ``failed_tests`` array."""
    staged = stg_transactions(raw)
    is_invalid = fails_any_staging_test()
    failed_tests = F.array(
        *[
            F.when(test.broken(), f"{test.name}({test.column})")
            for test in STAGING_TESTS.values()
        ]
    )
    rejected = staged.filter(is_invalid).withColumn(
        "failed_tests", F.array_compact(failed_tests)
    )
    return staged.filter(~is_invalid).toDF(*STAGING_COLUMN_MAP), rejected.toDF(
        *STAGING_COLUMN_MAP, "failed_tests"
    )


def staging_report(staged: DataFrame, counted: bool = False) -> DataFrame:
    """Build a report with one row per staging test in a single scan.

    Set ``counted`` if the input is already aggregated with ``defect_counts``.
    """
    counts = (
        [F.coalesce(F.sum(defect), F.lit(0)) for defect in STAGING_TESTS]
        if counted
        else defect_counts()
    )
    results = [
        F.struct(
            F.lit(test.column).alias("column_name"),
            F.lit(test.name).alias("test"),
            count.alias("failures"),
        )
        for test, count in zip(STAGING_TESTS.values(), counts)
    ]
    return _build_test_report(
        "stg_transactions", staged.agg(F.inline(F.array(*results)))
    )


def relationship_report(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Report referential integrity per foreign key; ``dimensions`` maps each key to its dimension table."""
    results = [
        _count_orphan_keys(fact, key, dimension).agg(
            F.lit(key).alias("column_name"),
            F.lit("relationships").alias("test"),
            F.expr("coalesce(sum(orphan_rows), 0) AS failures"),
        )
        for key, dimension in dimensions.items()
    ]
    return _build_test_report(
        "fct_transactions", reduce(DataFrame.unionByName, results)
    )


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their dimension, cast to strings, with their fact row counts."""
    orphans = [
        _count_orphan_keys(fact, key, dimension).select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("missing_value"),
            "orphan_rows",
        )
        for key, dimension in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, orphans)


def _count_orphan_keys(fact: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Count fact rows per orphan key, aggregating before the join to avoid skew from hot keys.

    Uses a left join because Spark pushes an anti join below the aggregation when it expects a small dimension.
    """
    counts = (
        fact.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("orphan_rows"))
    )
    dim_keys = dimension.select(F.col(key).alias("known_key"))
    return (
        counts.join(dim_keys, F.col(key) == F.col("known_key"), "left")
        .filter("known_key IS NULL")
        .drop("known_key")
    )


def _build_test_report(model: str, results: DataFrame) -> DataFrame:
    return results.select(
        F.lit(model).alias("model"), "*", F.expr("failures = 0 AS passed")
    )
