"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest

from rxtract.session import build_session
from rxtract.sources.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start from a temp directory so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("rxtract-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-data plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def samples_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(samples_folder):
    return os.path.join(samples_folder, "sf0.001")


@pytest.fixture(scope="session")
def sample_data(samples_folder):
    return os.path.join(samples_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
