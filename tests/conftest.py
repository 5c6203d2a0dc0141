"""Shared Spark session and test data fixtures."""

import os

import pytest

from riskmill.operators import ordering, skew
from riskmill.session import create_session
from tests import awkward_data
from tests.support import BOUNDARY_PAYMENTS, make_raw_df, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest provided dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a provided dataset with enough fraud cases to train on."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def boundary(spark):
    """Return twelve raw payments that cover the rules' boundary values."""
    return make_raw_df(spark, BOUNDARY_PAYMENTS)


@pytest.fixture
def busy_from(monkeypatch):
    """Return a function that lowers the hot-key threshold, so small datasets exercise the skew-handling paths."""

    def set_skew_threshold(row_count):
        monkeypatch.setattr(skew, "BUSY_ROWS", row_count)
        monkeypatch.setattr(ordering, "_COPIES_PER_CHUNK", 7)

    return set_skew_threshold
