"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from insightmill.session import build_session
from insightmill.storage.scratch import release_all


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Thousands of small queries produce a lot of generated code and short-lived objects.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("insightmill-tests", settings)
    yield session
    release_all(session)
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the sample data directory. Set ``TEST_SCALE`` to use a different scale factor."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def any_data(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_settings = []

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.append((key, spark.conf.get(key)))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings):
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
