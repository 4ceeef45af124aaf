"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from arpent.session import build_session
from arpent.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a local SparkSession with an unusual time zone to catch time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            # Enlarge the JVM code cache: thousands of short queries generate far more code than usual.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return a temporary directory path for the tables a test creates."""
    return str(tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def published(spark, store_dir):
    """Return a factory that reopens the test's store, simulating a separate process."""
    return lambda: Store(spark, store_dir)
