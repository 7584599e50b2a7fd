"""Shared fixtures for the Spark session and sample data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from ringmeter.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from ringmeter.queries.workspace import Workspace
from ringmeter.session import build_session
from tests import awkward
from tests.rows import make_agent, make_queue, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Force hot-key splitting even though the test tables are small.
        HOT_KEY_THRESHOLD_CONF: "1",
        # Results must be time zone independent. This zone has a half-hour offset and a DST change in the sample week.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with agent 'ann' and queue 'sales', with no calls or metrics."""
    input_dir = write_tables(
        tmp_path / "given", agents=[make_agent("ann")], queues=[make_queue("sales")]
    )
    return Workspace(spark, input_dir).store("agents", "queues")
