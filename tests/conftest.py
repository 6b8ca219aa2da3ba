import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from pingrid.session import build_session
from tests import world
from tests.plain.answers import Answers


@pytest.fixture(scope="session")
def spark():
    """Build a session in a time zone far from the calendar's, to expose any dependence on it.

    The test tables are tiny, so JIT compilation is limited to save time.
    """
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("pingrid tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def world_dir(tmp_path_factory):
    """Write the small edge-case tables from ``tests.world`` and return their directory."""
    return world.write(tmp_path_factory.mktemp("world"), world.tables())


@pytest.fixture(scope="session")
def answers(world_dir):
    return Answers(world_dir)


@pytest.fixture
def configured(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def configure(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of each DataFrame passed to ``F.broadcast`` during a test."""
    row_counts, original_broadcast = [], broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return row_counts
