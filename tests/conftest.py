from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from curbflow.operators.skew import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_TASK_ROWS_KEY,
    MIN_SPLIT_ROWS_KEY,
)
from curbflow.session import CHECKPOINT_DIR_KEY, STARTUP_SETTINGS, configure
from tests.awkward import generate_edge_case_tables
from tests.support import sample_data_dir, write_tables

# Test queries finish before the C2 JIT compiler pays off, and it doubles their CPU time.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield configure(session)
    session.stop()


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the split and broadcast thresholds so that small tables exercise skew handling."""
    spark.conf.set(MIN_SPLIT_ROWS_KEY, "4")
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    yield
    spark.conf.unset(MIN_SPLIT_ROWS_KEY)
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


@pytest.fixture
def small_tasks(spark: SparkSession, small_pieces: None) -> Iterator[int]:
    """Lower the maximum number of rows a task may sort or hash, and yield that limit."""
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    yield 500
    spark.conf.unset(MAX_TASK_ROWS_KEY)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    if request.param != "awkward":
        return sample_data_dir(request.param)
    request.getfixturevalue("small_pieces")
    return request.getfixturevalue("awkward_data")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
