"""Fixtures for the Spark session, the input tables, and limits that force the large-scale query plans."""

import os
from contextlib import chdir
from pathlib import Path

import duckdb
import pytest

from coterie.scratch import scratch_scope
from coterie.session import session_builder
from tests import side_by_side
from tests.support import LIMIT_PROFILES, overridden
from tests.tables import TABLES, write_tables_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the named analyses on this folder of tables instead"
    )


def pytest_collection_modifyitems(items):
    for test in filter(side_by_side.takes_part, items):
        test.fixturenames.append("outcomes")


def pytest_pyfunc_call(pyfuncitem):
    if "outcomes" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["outcomes"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def outcomes(request, spark, tmp_path_factory):
    return side_by_side.run_tests_concurrently(
        request.session.items, spark, tmp_path_factory
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose time-zone-dependent date arithmetic. Failed tasks
    # are retried, as on a cluster.
    builder = (
        session_builder("coterie-tests")
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
    )
    # Start in a temp directory so workers cannot import the package, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory) -> str:
    """Return the path to the smallest dataset, with edge-case rows added."""
    custom_dir = request.config.getoption("--tables", None)
    return custom_dir or write_tables_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def larger_tables(request, data_root) -> str:
    """Return the path to a dataset large enough to measure error or accuracy."""
    return request.config.getoption("--tables", None) or str(data_root / "sf0.01")


def _connect_with_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


@pytest.fixture(scope="session")
def sql(tables):
    return _connect_with_views(tables)


@pytest.fixture(scope="session")
def larger_sql(larger_tables):
    return _connect_with_views(larger_tables)


@pytest.fixture(scope="class", params=LIMIT_PROFILES)
def limits(request, spark):
    """Run each test twice, the second time with limits that force the large-scale query plans."""
    with overridden(spark, LIMIT_PROFILES[request.param]):
        yield
