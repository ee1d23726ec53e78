from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.session import session_builder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        # Use a time zone far from UTC to catch jobs that confuse the session-local date with the UTC date.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


def sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    """Return a folder of small edge-case tables with nulls, duplicates, ties and skewed keys."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), small_dir, odd_tables.build_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Return a folder in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), small_dir, {})


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory Derby database embedded in the test JVM; no server is started."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
