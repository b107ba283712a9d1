"""Shared fixtures for Spark sessions and input data directories."""

import os

import pytest

from coldlane import build_session
from tests.builders import write_inputs
from tests.messy_inputs import generate_messy_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with auto-broadcast and partition coalescing off, forcing large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request):
    """Run a test with both the small-table and large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return a directory of small input tables with nulls, duplicates and boundary values."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())
