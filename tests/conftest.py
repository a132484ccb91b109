"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from txnrisk.operators.skew import MIN_ROWS_SETTING
from txnrisk.session import build_session
from txnrisk.sources.layers import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that exercises large-scale code paths on small tables, in a non-UTC time zone.

    Lowers the hot-key threshold and disables automatic broadcast joins and AQE partition coalescing.
    """
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def house(spark) -> Iterator[Lakehouse]:
    """Yield a temporary lakehouse with three empty layers."""
    with Lakehouse.temporary(spark) as lakehouse:
        yield lakehouse


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing about 2,000 realistic transactions and their related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the directory containing about 20,000 transactions, with enough fraud cases to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables to a temporary directory and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))
