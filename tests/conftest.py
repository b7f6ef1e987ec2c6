"""Shared test fixtures."""

import os

import pytest

from tests.builders import write_tables
from tests.landing import LandingZone
from tests.odd_tables import make_edge_case_tables
from tillwatch.operators.skew import SAMPLE_EVERY_CONF
from tillwatch.session import build_session, overridden

# The tests run many tiny queries, which finish before the JVM's optimizing compiler pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "OFF",
    }
    return build_session("tests", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def as_at_scale(spark):
    """Force large-table code paths on small data: disable automatic broadcasts and sample every row for hot keys."""
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SAMPLE_EVERY_CONF: "1"}
    ):
        yield
