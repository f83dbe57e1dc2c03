"""Shared fixtures: the Spark session and the input data directories for query tests."""

import os

import pytest

from bannercast.session import session_builder, with_settings
from tests.hostile_data import generate_adversarial_tables
from tests.support import write_tables

# The tests run many small plans, for which the optimizing JIT compiler costs more than it saves.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Yield a session whose time zone differs from the JVM's, to expose a dependence on either."""
    session = (
        session_builder("bannercast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use the approximate shuffle sizes that Spark reports for thousands of partitions.
        .config("spark.shuffle.minNumPartitionsToHighlyCompress", "20")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{TEST_JVM_OPTIONS} -Duser.timezone=Asia/Seoul",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir_for_scale(scale: str) -> str:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{root_dir}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "hostile", "empty"])
def data_dir(request):
    """Parametrize over typical, adversarial (ties, nulls, boundary values) and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def shared(tmp_path_factory, monkeypatch):
    """Isolate the shared scratch directory so that a test can identify the files it created."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "bannercast.storage.scratch.shared_folder", lambda spark: str(shared_dir)
    )
    return shared_dir


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that Spark shuffles and splits small tables like large ones."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with with_settings(spark, thresholds):
        yield


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    """Prevent tests from connecting to a database configured in the developer's environment."""
    monkeypatch.delenv("BANNERCAST_DB_URL", raising=False)
