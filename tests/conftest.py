"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from rentalmart import build_session
from rentalmart.operators.skew import GROUP_LIMIT_SETTING
from tests import datasets
from tests.helpers import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose calculations that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Make small tables behave like large ones: skewed keys, many partitions and no automatic broadcast joins."""
    overrides = {
        GROUP_LIMIT_SETTING: "3",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the default and the skew-handling code path of an operator."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def _get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_sample():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), datasets.make_shop_dataset())


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), datasets.make_dirty_dataset())


@pytest.fixture(scope="session")
def nothing(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("nothing"), {})


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "published")
