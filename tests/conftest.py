"""Shared pytest fixtures for the Spark session and test data folders."""

import os

import pytest

from patronage.session import build_session
from tests.made_up import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the session time zone, so test in one with daylight saving.
            "spark.sql.session.timeZone": "Europe/London",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
