"""Shared fixtures for Spark sessions, data directories and small test tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.skew import HOT_KEY_ROWS_SETTING
from starsift.session import build_session
from starsift.sources.tables import read_table
from starsift.sources.workspace import CHECKPOINT_DIR_KEY, materialize
from tests.awkward_tables import write_edge_case_tables, write_table

_TEST_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Reduce query planning overhead, which dominates when running thousands of tiny jobs.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Write a single uncompressed event log so tests can read task metrics from it.
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
        for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    event_log_dir = tmp_path_factory.mktemp("events").as_uri()
    session = build_session({**_TEST_SPARK_CONF, "spark.eventLog.dir": event_log_dir})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that forces large-table code paths and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "60")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["ordinary", "awkward"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def setups(
    spark, cluster_like, medium_dir, awkward_dir
) -> dict[str, tuple[SparkSession, str]]:
    """Pair regular data with the default session and edge-case data with the cluster-like one."""
    return {"ordinary": (spark, medium_dir), "awkward": (cluster_like, awkward_dir)}


@pytest.fixture
def session(setups, kind) -> SparkSession:
    return setups[kind][0]


@pytest.fixture
def data_dir(setups, kind) -> str:
    return setups[kind][1]


@pytest.fixture(scope="module")
def started_jobs(request, setups) -> Iterator[dict[str, Future]]:
    """Run the jobs of a module's selected tests concurrently, since each leaves most cores idle."""

    def run_job(job: Callable, kind: str) -> object:
        output = job(*setups[kind])
        return materialize(output) if isinstance(output, DataFrame) else output

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.nodeid: pool.submit(
            run_job, mark.kwargs["run"], item.callspec.params["kind"]
        )
        for item in request.session.items
        if item.module is request.module and (mark := item.get_closest_marker("job"))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs, kind):
    """Return the result of calling the test's `job` marker function with `(session, data_dir)`."""
    return started_jobs[request.node.nodeid].result()


@pytest.fixture
def table(spark, tmp_path_factory) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that writes rows with a named table's schema and reads them back."""

    def create_table(name: str, rows: list[tuple]) -> DataFrame:
        output_dir = tmp_path_factory.mktemp(name)
        write_table(output_dir, name, rows)
        return read_table(spark, str(output_dir), name)

    return create_table
