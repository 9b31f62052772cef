"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from chartloom.operators.lookup import BROADCAST_LIMIT_SETTING
from chartloom.session import build_session, settings_applied
from chartloom.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.builders import collect_sorted_rows, write_snapshot

# Disable broadcasts so that joins use the same strategy as they do on large tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def nothing_is_small(spark):
    with settings_applied(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with broadcast joins and once with shuffle joins."""
    with settings_applied(
        spark, NO_BROADCAST_SETTINGS if request.param == "shuffled" else {}
    ):
        yield


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables and collects its sorted rows."""

    def run_query(query, *columns, **tables):
        data_dir = write_snapshot(tmp_path_factory.mktemp("given"), **tables)
        return collect_sorted_rows(query(spark, data_dir), *columns)

    return run_query
