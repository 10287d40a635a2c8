"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowlens import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_sample_data_dir, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--awkward-seed", type=int, default=0, help="varies the made-up odd tables"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Spark session in a non-UTC time zone, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    """Directory of realistic sample tables."""
    return str(get_sample_data_dir() / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def awkward_rows(request: pytest.FixtureRequest) -> dict[str, list]:
    return generate_edge_case_tables(request.config.getoption("--awkward-seed"))


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list]
) -> str:
    """Directory of edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
