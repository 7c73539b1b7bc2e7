import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import CLUSTER_LIKE_CONF, Tables, write_tables
from venuemill.cli import QUERIES
from venuemill.schemas import TABLES
from venuemill.session import build_session, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="Table sets to check the queries on: folders in TEST_DATA_DIR, empty, or awkward with an optional seed.",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session's time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory) -> Tables:
    """Provide the requested table set. The ``awkward`` edge-case set is processed as if it were large and skewed."""
    name, session = request.param, spark.newSession()
    if name.startswith("awkward"):
        seed = int(name.removeprefix("awkward") or 1)
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), **generate_edge_case_tables(seed)
        )
        for key, value in CLUSTER_LIKE_CONF.items():
            session.conf.set(key, value)
    elif name == "empty":
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), **dict.fromkeys(TABLES, [])
        )
    else:
        data_dir = request.getfixturevalue("data_root") / name
    table_set = Tables(session, data_dir)
    if (
        sum("tables" in test.fixturenames for test in request.session.items)
        > len(QUERIES) / 2
    ):
        table_set.run_together(QUERIES.values())
    return table_set


@pytest.fixture(params=["small", "cluster-like"])
def any_scale(request, spark):
    """Run a test twice: with default settings, then with broadcasts disabled and most keys treated as hot keys."""
    with session_settings(
        spark, CLUSTER_LIKE_CONF if request.param == "cluster-like" else {}
    ):
        yield
