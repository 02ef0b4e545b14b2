import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, sample_dir, write_inputs
from tripmart.limits import LARGE_DATA_BYTES
from tripmart.session import build_session, override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # JVM warm-up and checksum file writes dominate the runtime on tiny tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that creates a data directory with the given rows as its trips table."""
    return lambda *trips: write_inputs(
        tmp_path_factory.mktemp("data"), trips=list(trips)
    )


@pytest.fixture
def cluster_routes(spark):
    with override_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def bulky_routes(spark):
    with override_conf(spark, {LARGE_DATA_BYTES.setting: 0}):
        yield


@pytest.fixture(params=["small routes", "cluster routes"])
def either_route(request, spark):
    with override_conf(
        spark, LARGE_SCALE_CONF if request.param == "cluster routes" else {}
    ):
        yield
