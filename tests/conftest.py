"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables, write_empty_tables
from txnrisk.operators.skew import HOT_KEY_ROWS_SETTING, CHUNK_ROWS_SETTING
from txnrisk.session import SESSION_SETTINGS
from txnrisk.storage.files import Location
from txnrisk.storage.workspace import BROADCAST_BYTES_SETTING

pytest.register_assert_rewrite("tests.compare")

_THREADS = 4
_OUTCOMES = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The inputs are tiny, so limiting JIT compilation speeds up the tests.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.stream.error.file={temp_dir}/derby.log",
    ]
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        # Results must not depend on the time zone: use a non-UTC one with a DST gap on 2025-03-09.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the provided sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that sets an otherwise unset Spark config for the duration of the test."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small data: split hot keys and disable broadcasts."""
    configure(HOT_KEY_ROWS_SETTING, 3)
    configure(CHUNK_ROWS_SETTING, 3)
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly discarding shuffle output and cached RDD blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def simulate_executor_loss() -> None:
        interval_seconds = 0.5
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            interval_seconds *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        yield
        stop_event.set()
        future.result()


@pytest.fixture
def side_by_side(request):
    """Provide a function that returns ``run(name)`` for a test parametrized by ``name``.

    On small inputs, run time is dominated by single-threaded query planning. The first test case
    therefore runs all selected cases in a thread pool, and each gets its own result or exception.
    """

    def get_result(run: Callable[[str], object]):
        futures = request.session.stash.setdefault(_OUTCOMES, {})
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(_THREADS) as pool:
                futures |= {
                    case: pool.submit(run, case.callspec.params["name"])
                    for case in cases
                }
        return futures[request.node].result()

    return get_result
