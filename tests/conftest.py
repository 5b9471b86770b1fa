"""Shared fixtures: a local SparkSession, sample datasets and temporary directories for test tables."""

import os
from pathlib import Path

import pytest

from commentlens.session import build_session
from tests.support.awkward import populate_edge_case_rows
from tests.support.tables import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    folder = TableFolder(tmp_path_factory.mktemp("awkward"))
    populate_edge_case_rows(folder)
    return folder.path


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return TableFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def tables(tmp_path) -> TableFolder:
    return TableFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
