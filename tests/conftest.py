import os

import hypothesis
import pytest

from tagloom import limits
from tagloom.session import build_session
from tagloom.sources.jdbc import JdbcPostStore
from tests import awkward_tables
from tests.helpers import settings, write_tables

# Disable Hypothesis timing checks: speed is not under test and varies widely alongside a busy Spark session.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")

#: Low thresholds that force even tiny tables through the large-data code paths, plus a non-UTC time zone.
PARTITIONED_CONF = {
    limits.INLINE_ROWS.key: 0,
    limits.BROADCAST_BYTES.key: 0,
    limits.HOT_KEY_ROWS.key: 20,
    limits.BLOCK_VECTORS.key: 40,
    limits.FILE_LINES.key: 7,
    limits.READ_BYTES.key: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", {**options, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def partitioned(spark):
    with settings(spark, PARTITIONED_CONF):
        yield


@pytest.fixture(params=["small", "partitioned"])
def either_path(request):
    """Run a test once with the default limits and once with ``PARTITIONED_CONF``."""
    if request.param == "partitioned":
        request.getfixturevalue("partitioned")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test once on the sample tables and once on the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    """Return a JDBC post store backed by Spark's bundled Derby, which runs in memory and needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcPostStore(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "stored_posts",
        connections=3,
    )
