"""Start, monitor and stop a job's streaming queries as a group."""

from __future__ import annotations

import json
import math
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbflow.functions.times import DAY, HOUR, LATENESS, WINDOW, format_duration
from curbflow.losses import log_dropped_count
from curbflow.session import SHUFFLE_PARTITIONS_KEY, configure, short_lived
from curbflow.sources.files import FileSystem
from curbflow.sources.metric_folders import WRITE_OPTIONS

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied unless already set on the session. RocksDB keeps state off-heap, and with changelog
# checkpointing each batch uploads only its changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, the default manager spawns a process for every checkpoint file rename.
_CHECKPOINT_FILE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_ONE_MINUTE_INTERVAL = "60 seconds"
_POLL_SECONDS = 0.05
_LIVE_POLL_SECONDS = 1.0
_GRACE_SECONDS = 5.0

# Spark's watermark starts at the Unix epoch and drops older rows, so shift event times forward.
_TIME_SHIFT = 2000 * 366 * DAY

LOSSES = "losses"
REJECTED, LATE = "rejected", "late"
_LOSS_LOG_MESSAGES = {
    REJECTED: "messages were rejected",
    LATE: "late inputs were dropped",
}


@dataclass(frozen=True)
class StreamSettings:
    """Output paths and runtime options for a streaming job. Durations are in microseconds.

    A `live` job runs continuously, with a trigger interval per query unless `output_every`
    (e.g. "20 seconds") overrides it. Otherwise the job processes the available data and stops.
    In both modes, a restart resumes from the checkpoints. `state_partitions` is fixed on the
    first run and defaults to the session's shuffle partitions.

    A single start time far in the future closes every earlier window and makes all subsequent
    trips late. With `max_clock_lead`, the trip metrics reject messages whose start time is ahead
    of their arrival time by more than that duration.

    A running job retains the last `keep_versions` versions of the state and tables it writes. The
    file sink logs for decoded and dropped messages expire entries after `decoded_retention`
    (e.g. "7d"), after which storage lifecycle rules may delete the files. `max_files_per_batch`
    limits how many decoded files the metric queries read per batch when processing a backlog.
    """

    output_root: str
    checkpoint_root: str | None = None
    live: bool = False
    output_every: str | None = None
    window: int = WINDOW
    lateness: int = LATENESS
    max_clock_lead: int | None = None
    state_partitions: int | None = None
    keep_versions: int = 2
    decoded_retention: str | None = None
    max_files_per_batch: int | None = None

    def folder(self, name: str) -> str:
        return f"{self.output_root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root or self.folder('_checkpoints')}/{name}"

    def watermarked(
        self, df: DataFrame, time_col: str = "start_time", lateness: int | None = None
    ) -> DataFrame:
        """Shift `time_col` by whole windows and watermark it. Undo the shift with `restored`."""
        shifted = df.withColumn(
            time_col, timestamp_micros(unix_micros(time_col) + self._shift())
        )
        delay = self.lateness if lateness is None else lateness
        return shifted.withWatermark(time_col, format_duration(delay))

    def restored(self, df: DataFrame, *columns: str) -> DataFrame:
        """Undo the time shift applied by `watermarked` in the given columns."""
        shifted_back = (
            timestamp_micros(unix_micros(name) - self._shift()) for name in columns
        )
        return df.withColumns(dict(zip(columns, shifted_back)))

    def _shift(self) -> int:
        step = math.lcm(self.window, HOUR)
        return -(-_TIME_SHIFT // step) * step


class StreamJob:
    """A group of streaming queries that fail and stop together. Usable as a context manager.

    During `wait`, it logs each batch that rejected messages or dropped late inputs, and writes
    those counts to `losses/<query>-<batch>.json`.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = configure(spark)
        self.settings = settings
        self.queries: dict[str, StreamingQuery] = {}
        self._counts: dict[str, Counter[str]] = defaultdict(Counter)
        self._counted_batch: dict[str, int] = {}
        self._followers: list[Callable[[str, dict], None]] = []

    def append_json(
        self, df: DataFrame, name: str, every: str = _ONE_MINUTE_INTERVAL
    ) -> StreamJob:
        """Append `df` exactly once to JSON Lines part files in folder `name`."""
        writer = df.writeStream.format("json").options(**WRITE_OPTIONS)
        return self.start(
            writer.option("path", self.settings.folder(name)), name, every
        )

    def append_parquet(
        self,
        df: DataFrame,
        name: str,
        every: str = _ONE_MINUTE_INTERVAL,
        partition_by: str | None = None,
        retention: str | None = None,
    ) -> StreamJob:
        """Append `df` exactly once to Parquet files in folder `name`."""
        writer = df.writeStream.format("parquet").option(
            "path", self.settings.folder(name)
        )
        writer = writer.option("retention", retention) if retention else writer
        return self.start(
            writer.partitionBy(partition_by) if partition_by else writer, name, every
        )

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamJob:
        """Pass each micro-batch and its ID to `write_batch`, which must be idempotent."""

        def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        return self.start(
            df.writeStream.outputMode(mode).foreachBatch(write_and_clean_up), name
        )

    def start(
        self,
        writer: DataStreamWriter,
        name: str,
        every: str = _ONE_MINUTE_INTERVAL,
        *,
        ticking: bool = False,
    ) -> StreamJob:
        """Start a query with its own checkpoint. With `ticking`, it always runs until stopped."""
        checkpoint = self.settings.checkpoint(name)
        if self.settings.live or ticking:
            writer = writer.trigger(processingTime=self.settings.output_every or every)
        else:
            writer = writer.trigger(availableNow=True)
        try:
            with _override_conf(self.spark, self._session_settings(checkpoint)):
                self.queries[name] = writer.option(
                    "checkpointLocation", checkpoint
                ).start()
        except Exception:
            self.stop()
            raise
        return self

    def after_each_batch(self, callback: Callable[[str, dict], None]) -> None:
        """Register `callback(query_name, progress)` to run per committed batch during `wait`."""
        self._followers.append(callback)

    def wait(self, until: Callable[[], bool] = lambda: False) -> StreamJob:
        """Block until all queries terminate or `until()` is true. A failure stops all queries."""
        try:
            while True:
                running = [query for query in self.queries.values() if query.isActive]
                self._count_new_batches()
                for query in self.queries.values():
                    if query not in running:
                        query.awaitTermination()
                if not running or until():
                    return self
                time.sleep(_LIVE_POLL_SECONDS if self.settings.live else _POLL_SECONDS)
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> StreamJob:
        """Block until a live job has processed all available input and written its results."""
        try:
            # Drain in start order, since a query may feed those started after it.
            for query in self.queries.values():
                # The first call can return on a trigger that polled for input before the call.
                query.processAllAvailable()
                query.processAllAvailable()
        except BaseException:
            self.stop()
            raise
        return self.wait(until=lambda: True)

    def stop(self) -> None:
        """Stop all queries, giving batches a grace period. Interrupted batches rerun on restart."""
        deadline = time.monotonic() + _GRACE_SECONDS
        for query in self.queries.values():
            while _is_trigger_active(query) and time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS)
            query.stop()
        self._count_new_batches()

    def observed(self, name: str, metric: str) -> int:
        """Return the sum of a query's `observe(metric, ...)` over all batches since it started."""
        self._count_new_batches()
        return self._counts[name][metric]

    def dropped_as_late(self, name: str) -> int:
        """Return the number of late rows dropped by the watermark since the query started.

        Rows with the same key and window are pre-aggregated before the drop, so they count as one.
        """
        return self.observed(name, LATE)

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def _count_new_batches(self) -> None:
        """Accumulate new batch metrics, since Spark keeps only a query's last 100 updates."""
        for name, query in self.queries.items():
            for progress in _progress_after(query, self._counted_batch.get(name, -1)):
                self._counted_batch[name] = progress["batchId"]
                observed = progress.get("observedMetrics", {}).items()
                counts = {
                    metric: sum(filter(None, row.values())) for metric, row in observed
                }
                counts[LATE] = sum(
                    op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]
                )
                self._counts[name].update(counts)
                self._record_losses(
                    name,
                    progress["batchId"],
                    {k: counts.get(k, 0) for k in _LOSS_LOG_MESSAGES},
                )
                for callback in self._followers:
                    callback(name, progress)

    def _record_losses(self, name: str, batch_id: int, losses: dict[str, int]) -> None:
        for reason in filter(losses.get, losses):
            log_dropped_count(
                losses[reason],
                f"{_LOSS_LOG_MESSAGES[reason]} in batch {batch_id} of {name}.",
            )
        path = f"{self.settings.folder(LOSSES)}/{name}-{batch_id:012d}.json"
        if any(losses.values()) and not (fs := FileSystem(self.spark)).exists(path):
            fs.create_text(
                path, json.dumps({"query": name, "batch": batch_id, **losses})
            )

    def _session_settings(self, checkpoint: str) -> dict[str, str]:
        defaults = dict(_STATE_STORE_DEFAULTS)
        if FileSystem(self.spark).qualified(checkpoint).startswith("file:"):
            defaults |= _CHECKPOINT_FILE_DEFAULTS
        overrides = {
            k: v for k, v in defaults.items() if self.spark.conf.get(k, None) is None
        }
        if self.settings.state_partitions:
            overrides[SHUFFLE_PARTITIONS_KEY] = str(self.settings.state_partitions)
        # Merge sessions map-side to reduce the shuffle for hot keys such as shared accounts.
        overrides[
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        ] = "true"
        return overrides


def _progress_after(query: StreamingQuery, batch_id: int) -> list[dict]:
    """Return progress updates for batches after `batch_id`, oldest first.

    Uses the JVM query because PySpark's `recentProgress` would also convert the older updates.
    """
    updates = []
    for java_progress in reversed(query._jsq.recentProgress()):
        if java_progress.batchId() <= batch_id:
            break
        updates.append(json.loads(java_progress.json()))
    # Idle queries also report progress, using the ID of a batch that has not run yet.
    return [
        progress
        for progress in reversed(updates)
        if "addBatch" in progress["durationMs"]
    ]


def _is_trigger_active(query: StreamingQuery) -> bool:
    return query.isActive and query.status["isTriggerActive"]


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query copies the config when it starts."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
