"""Shared fixtures for Spark sessions and input directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_fleet
from wakeline.plans.scratch import BROADCAST_BYTES_SETTING
from wakeline.plans.skew import SKEW_THRESHOLD_SETTING
from wakeline.session import build_session
from wakeline.sinks.buckets import BUCKET_BYTES_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths: skew splitting, bucketed state and no broadcasts.

    It also uses a time zone far from UTC, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "8")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(BUCKET_BYTES_CONF, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def stored_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd_fleet")
    odd_fleet.write_input_tables(input_dir)
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def pool(spark):
    """Provide a thread pool to run small Spark jobs concurrently, since they spend most of their time waiting."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)
