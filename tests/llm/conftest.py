"""Spark configuration for the text operator tests."""

import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: each task starts a Python worker, and eight would add no coverage."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
