"""Streaming jobs that consume raw trip messages.

JSON parsing is the most expensive step, so each job does it once. The first query appends decoded
messages to Parquet, partitioned into accepted trips and rejected payloads. The metric queries read
only the columns they need from the accepted trips. Every step commits exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from curbflow.functions.times import SECOND, format_duration
from curbflow.operators.frames import union_all
from curbflow.plans import messages
from curbflow.plans.metrics import compute_window_metrics
from curbflow.plans.segments import SEGMENTS, explode_segments, segment_metrics
from curbflow.schemas import METRIC_TABLES, MetricTable
from curbflow.sources.metric_folders import WRITE_OPTIONS
from curbflow.sources.tables import stream_parquet
from curbflow.sources.topics import MessageSource
from curbflow.streaming.runtime import REJECTED, StreamJob, StreamSettings

DECODED_TRIPS = "decoded-trips"
DECODED_SEGMENT_ROWS = "decoded-segment-rows"
FARE_DEBUG = "debug"
FARE_REJECTS = "debug-rejected"
PROCESSING_TIME_SEGMENTS = "clock-segments"

_WINDOW_COLUMNS = ("window_start", "window_end")
_DECODE_INTERVAL = "10 seconds"
_TICK_INTERVAL = "10 seconds"


def segment_folder(segment: str) -> str:
    return f"{segment}_metrics"


def start_trip_metrics(
    spark: SparkSession,
    source: MessageSource,
    settings: StreamSettings,
    tables: Sequence[MetricTable] = METRIC_TABLES,
) -> StreamJob:
    """Start the main job, which writes one folder of event-time metrics per table."""
    job = StreamJob(spark, settings)
    decode = partial(messages.decode_trips, max_clock_lead=settings.max_clock_lead)
    return add_window_metrics(
        job, _start_shared_decoder(job, source, decode, DECODED_TRIPS), tables
    )


def add_window_metrics(
    job: StreamJob, trips: DataFrame, tables: Sequence[MetricTable]
) -> StreamJob:
    """Append each window once, when the watermark reaches its end.

    The watermark is the latest start time minus `lateness`. Late trips are counted while their
    window is open and dropped after it closes.
    """
    for table in tables:
        metrics = compute_window_metrics(
            job.settings.watermarked(trips), table, job.settings.window
        )
        job.append_json(job.settings.restored(metrics, *_WINDOW_COLUMNS), table.folder)
    return job


def start_segment_metrics(
    spark: SparkSession, source: MessageSource, settings: StreamSettings
) -> StreamJob:
    """Start a job that writes one metric folder per segment, windowed by broker arrival time.

    Arrival timestamps are never late, so a window closes on the first message past its end.
    """
    job = StreamJob(spark, settings)
    df = _start_shared_decoder(
        job, source, messages.decode_segment_rows, DECODED_SEGMENT_ROWS
    )
    df = settings.watermarked(df, "arrived_at", lateness=0)
    for segment, key in SEGMENTS.items():
        metrics = segment_metrics(
            explode_segments(df, {segment: key}), "arrived_at", settings.window
        )
        job.append_json(
            settings.restored(metrics, *_WINDOW_COLUMNS).drop("segment"),
            segment_folder(segment),
        )
    return job


def start_clock_segments(
    spark: SparkSession, source: MessageSource, settings: StreamSettings
) -> StreamJob:
    """Start a job that emits processing-time segment metrics, even while the source is idle.

    Spark only advances the watermark when rows arrive, so each batch includes a heartbeat row
    that carries a timestamp but is excluded from the metrics. Unless the job is live, this blocks
    until the windows of all available messages have closed, then returns the stopped job.
    """
    job = StreamJob(spark, settings)
    segments_df = explode_segments(
        _start_shared_decoder(
            job, source, messages.decode_segment_rows, DECODED_SEGMENT_ROWS
        )
    )
    heartbeats = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    heartbeats = heartbeats.select(lit("tick").alias("segment"))
    timestamped_df = (
        union_all([segments_df.observe("taken", count("*")), heartbeats])
        .withColumn("processed_at", current_timestamp())
        .withWatermark("processed_at", format_duration(0))
    )
    metrics = segment_metrics(timestamped_df, "processed_at", settings.window)
    writer = metrics.writeStream.format("json")
    writer = writer.options(
        path=settings.folder(PROCESSING_TIME_SEGMENTS), **WRITE_OPTIONS
    )
    job.start(
        writer.partitionBy("segment"),
        PROCESSING_TIME_SEGMENTS,
        _TICK_INTERVAL,
        ticking=True,
    )
    if not settings.live:
        job.wait(until=_make_windows_closed_check(job)).stop()
    return job


def start_fare_tap(
    spark: SparkSession, source: MessageSource, settings: StreamSettings
) -> StreamJob:
    """Write each message's passenger and price, routing invalid messages to a separate folder."""
    decoded_df = messages.decode_fares(source.stream(spark))
    fares = messages.accepted(_observe_reject_count(decoded_df)).select(
        *messages.FARE_SCHEMA.names
    )
    job = StreamJob(spark, settings).append_json(fares, FARE_DEBUG, every="5 seconds")
    return job.append_parquet(messages.rejected(decoded_df), FARE_REJECTS)


def _observe_reject_count(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.observe(REJECTED, count("reason"))


def _start_shared_decoder(
    job: StreamJob,
    source: MessageSource,
    decode: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    """Start decoding into folder `name`, and return its accepted rows as a stream."""
    decoded_df = _observe_reject_count(decode(source.stream(job.spark)))
    settings = job.settings
    job.append_parquet(
        decoded_df, name, _DECODE_INTERVAL, messages.STATUS, settings.decoded_retention
    )
    if not settings.live:
        job.wait()
    staged_df = stream_parquet(
        job.spark,
        settings.folder(name),
        decoded_df.schema,
        settings.max_files_per_batch,
    )
    return messages.accepted(staged_df)


def _make_windows_closed_check(job: StreamJob) -> Callable[[], bool]:
    """Return a predicate that checks whether the windows of all rows read by any run have closed.

    Rows are timestamped before they are counted, so none is later than the last count change.
    """
    window_seconds, row_count, last_changed_at = (
        job.settings.window / SECOND,
        0,
        time.time(),
    )

    def all_windows_closed() -> bool:
        nonlocal row_count, last_changed_at
        progress = job.queries[PROCESSING_TIME_SEGMENTS].lastProgress
        if row_count != (
            current_count := job.observed(PROCESSING_TIME_SEGMENTS, "taken")
        ):
            row_count, last_changed_at = current_count, time.time()
        watermark = progress and progress.eventTime.get("watermark")
        last_window_end = (last_changed_at // window_seconds + 1) * window_seconds
        return (
            bool(watermark)
            and datetime.fromisoformat(watermark).timestamp() >= last_window_end
        )

    return all_windows_closed
