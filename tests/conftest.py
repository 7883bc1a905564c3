"""Shared fixtures for the Spark session, test data directories and temporary tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from loadwright.session import get_session, temporary_settings
from loadwright.warehouse.tables import Table
from loadwright.workspace import Workspace
from tests.extreme_rows import copy_with_extreme_rows
from tests.support import open_database

# Each example runs a Spark job, so property tests use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    session = get_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return the TEST_TABLES directory if set, else the dirtiest dataset plus edge-case rows."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if "TEST_TABLES" in os.environ:
        return str(root / os.environ["TEST_TABLES"])
    source_dir = root / "odd" if (root / "odd").is_dir() else root / "sf0.01"
    return str(copy_with_extreme_rows(source_dir, tmp_path_factory.mktemp("tables")))


@pytest.fixture
def database(data_dir):
    with open_database(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the directory of a dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def large_database(large_data_dir):
    with open_database(large_data_dir) as connection:
        yield connection


@pytest.fixture
def space(spark):
    return Workspace(spark, "test")


@pytest.fixture
def table(spark, space):
    """Return a handle to a table that does not exist yet."""
    return Table(spark, space.table("subject"))


@pytest.fixture
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, overrides):
        yield
