"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.built_tables import write_tables
from tests.helpers import Tables, setting


def _get_test_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the job tests on this folder under TEST_DATA_DIR, such as sf0.1",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory) -> Tables:
    """Provide small tables with edge-case rows and hot keys, unless ``--tables`` is set."""
    if dataset_name := request.config.getoption("--tables"):
        return Tables(spark, _get_test_data_path(dataset_name))
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="session")
def large_tables(request, spark) -> Tables:
    """Provide tables with enough rows to evaluate model accuracy."""
    dataset_name = request.config.getoption("--tables") or "sf0.01"
    return Tables(spark, _get_test_data_path(dataset_name))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
