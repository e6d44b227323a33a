"""Session configuration, shared working directories and checkpointing."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from curbflow.sources.files import FileSystem

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Optional static configs, which can only be set when the session is built.
STARTUP_SETTINGS = {
    # Capturing each column's Python call site costs a dozen JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling when an iteration or micro-batch exceeds the default of 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_REQUIRED_SETTINGS = {
    # Every date, hour and window in the library is in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A duplicate JSON key in a message takes its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this one has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "short_lived_copies", default=None
)
_checkpoint_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library relies on. Every reader in `sources` calls this."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        # In local mode, Spark's default of 200 only slows down streaming and iterative jobs.
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curbflow-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/curbflow/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path under the checkpoint directory."""
    return output_dir.rstrip("/") if output_dir else new_work_dir(spark, "output")


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The checkpoint lasts until it is released, or until the application or an
    enclosing `short_lived` block ends.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "scratch")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    if (scoped_paths := _scoped_checkpoints.get()) is None:
        FileSystem(spark).remove_scratch_at_exit(path)
    else:
        scoped_paths.append(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete `materialize` checkpoints that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _checkpoint_paths.pop(df, None):
            FileSystem(df.sparkSession).remove_scratch(path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    archive = io.BytesIO()
    if (
        package_dir.is_dir()
    ):  # Otherwise the package was already submitted as an archive.
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        fs = FileSystem(spark)
        path = f"{new_work_dir(spark, 'library')}.zip"
        fs.create_bytes(path, archive.getvalue())
        fs.remove_scratch_at_exit(path)
        spark.sparkContext.addPyFile(fs.qualified(path))
    _contexts_with_library.add(spark.sparkContext)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` checkpoints on exit. Required for long-running streams."""
    scoped_paths: list[str] = []
    token = _scoped_checkpoints.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in scoped_paths:
            FileSystem(spark).remove_scratch(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
