"""Verify, per window, that the metric folders count every topic message exactly once.

The audit runs as a separate job that reads the topic from the beginning and maintains its own
counts. It is independent of the audited job's checkpoints, and each run reads only new messages.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from curbflow import schemas
from curbflow.functions.times import window_start_micros
from curbflow.operators.frames import empty_frame, union_all
from curbflow.operators.ordered import OrderedScan, min_after
from curbflow.plans.messages import accepted, decode_trips
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.sources.metric_folders import read_metrics
from curbflow.sources.topics import TextFolderTopic
from curbflow.streaming.runtime import StreamJob, StreamSettings

TOPIC_COUNTS = "topic-census"

_TABLES = dict(zip(("driver", "passenger", "route"), schemas.METRIC_TABLES))
_STORED_COUNT_COLUMNS = [
    f"{name}_{metric}" for metric in ("rows", "trips") for name in _TABLES
]
_TOPIC_COUNTS_SCHEMA = schemas.struct_of(
    publish=schemas.INT,
    window=schemas.LONG,
    published=schemas.LONG,
    newest=schemas.LONG,
)


def audit_topic(
    spark: SparkSession, topic: TextFolderTopic, settings: StreamSettings
) -> DataFrame:
    """Return one audit row per `window_start` in the topic or the metric folders.

    Each row has the valid message count (`published`), the first publish that allowed the window
    to close (`closed_by`, null if still open), and each folder's row and trip counts.
    """
    topic_counts = _update_topic_counts(spark, topic, settings)
    stored_counts = [
        read_metrics(spark, settings.output_root, table).select(
            unix_micros("window_start").alias("window"),
            lit(1).alias(f"{name}_rows"),
            col("trip_count").alias(f"{name}_trips"),
        )
        for name, table in _TABLES.items()
    ]
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("published", *_STORED_COUNT_COLUMNS)
    )
    windows = union_all([topic_counts, *stored_counts]).groupBy("window").agg(*sums)

    # Order windows and publishes together by event time. A window is closed by any publish whose
    # max event time is at or after the window's close time.
    close_cols = {
        "time": col("window") + settings.window + settings.lateness,
        "tie": lit(-1),
    }
    max_event_times = topic_counts.groupBy("publish").agg(F.max("newest").alias("time"))
    events = union_all(
        [
            windows.withColumns(close_cols),
            max_event_times.withColumn("tie", col("publish")),
        ]
    )
    with_closed_by = (
        OrderedScan.of(events, [], ["time", "tie"])
        .add(closed_by=min_after("publish"))
        .rows()
    )
    return with_closed_by.filter(col("publish").isNull()).select(
        timestamp_micros("window").alias("window_start"),
        "published",
        "closed_by",
        *_STORED_COUNT_COLUMNS,
    )


def has_count_mismatch() -> Column:
    """Flag audited windows where any folder's trip count differs from the count expected so far."""
    expected = when(col("closed_by").isNull(), 0).otherwise(col("published"))
    return exists(
        array(*(f"{name}_trips" for name in _TABLES)), lambda actual: actual != expected
    )


def _update_topic_counts(
    spark: SparkSession, topic: TextFolderTopic, settings: StreamSettings
) -> DataFrame:
    table = IncrementalAggregateTable(
        spark, settings.folder(TOPIC_COUNTS), _aggregate_counts
    )
    messages = accepted(decode_trips(topic.stream(spark, numbered=True))).select(
        "publish",
        window_start_micros("start_time", settings.window).alias("window"),
        lit(1).alias("published"),
        unix_micros("start_time").alias("newest"),
    )

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, _aggregate_counts(batch_df))

    StreamJob(spark, replace(settings, live=False)).for_each_batch(
        messages, TOPIC_COUNTS, write_counts
    ).wait()
    return table.read() if table.last() else empty_frame(spark, _TOPIC_COUNTS_SCHEMA)


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("publish", "window").agg(
        F.sum("published").alias("published"), F.max("newest").alias("newest")
    )
