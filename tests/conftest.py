"""Shared SparkSession and data directory fixtures."""

import os

import pytest

from tests.awkward_shop import write_edge_case_dataset
from tests.building import write_input_tables
from tillsight.session import build_session
from tillsight.sources.outputs import OutputFolder

pytest.register_assert_rewrite("tests.comparing")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=8, config={"spark.driver.memory": "6g"})
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that forces large-scale query plans and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")
