from __future__ import annotations

import os
from pathlib import Path

import pytest

from eventfeat.session import build_session
from eventfeat.sources.schemas import SCHEMAS
from tests.tables import WORKED_EXAMPLE, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """A session whose time zone has a midnight DST transition in the data range (2016-10-16)."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles use multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def rows_read(spark):
    """Return a helper that runs a function and counts the rows its tasks read from files."""
    executor = getattr(spark._jvm, "org.apache.spark.executor.Executor")
    counter = executor.executorSourceLocalModeOnly().METRIC_INPUT_RECORDS_READ()

    def count_rows_read(action):
        before = counter.getCount()
        action()
        return counter.getCount() - before

    return count_rows_read


@pytest.fixture(scope="session")
def shop_dir():
    """Realistic tables with about 2,000 users."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))
