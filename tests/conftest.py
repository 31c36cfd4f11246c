"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from shoplore.runtime import build_session
from shoplore.sources.lakehouse import Lakehouse
from tests.odd_shop import generate_edge_case_exports, write_exports
from tests.stopping import with_failure_injection

# Disable partition coalescing and automatic broadcast joins so that small test data is executed like large data.
_CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    session = build_session(
        "shoplore-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Set session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(original_values.items()):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    for name, value in _CLUSTER_LIKE_SETTINGS.items():
        configure(name, value)


@pytest.fixture(scope="session")
def cluster_like_spark(spark):
    session = spark.newSession()
    for name, value in _CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_failure_injection(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_shop(samples):
    """Return the path of a dataset large enough to train the models."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_exports()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty_shop"))
