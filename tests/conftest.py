"""Shared fixtures for the Spark session, data directories and lakes."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.building import InputTables, generate_edge_case_tables
from trendlake.schemas import INPUT_SCHEMAS
from trendlake.session import build_session
from trendlake.sources.lake import Lake

# Each example is a full Spark table, so run only a few deterministic examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor such as 'sf0.01' to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write small tables with many ties, nulls, duplicates and edge-case strings."""
    return InputTables(tmp_path_factory.mktemp("odd")).add(
        **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("empty")).add(
        **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture
def inputs(tmp_path):
    """Provide an empty data directory for the test to populate."""
    return InputTables(tmp_path / "inputs")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def reopen(spark):
    """Return a function that reopens a lake, simulating a new process with a non-persistent catalog."""

    def reopen_lake(lake: Lake) -> Lake:
        return Lake(spark, lake.root, f"{lake.database}_again")

    return reopen_lake
