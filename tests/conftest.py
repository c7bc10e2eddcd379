"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import STRESS_CONF, settings

# Disable timing checks: load from Spark makes per-example timings unreliable.
hypothesis.settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(params=["whole", "strained"])
def either_way(request, spark):
    """Run a test with the default config, then with ``STRESS_CONF`` to force large-data paths."""
    with settings(spark, STRESS_CONF if request.param == "strained" else {}):
        yield request.param


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
