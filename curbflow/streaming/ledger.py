"""Trip metrics with an audit ledger that tracks every message as counted, rejected or late.

Spark drops late rows inside its state store, where they can't be retained or even counted exactly.
This job's first query therefore classifies each batch using the same watermark rule, records the
counts in a ledger, and stages the batch for four downstream queries. Three write metrics for the
counted messages, and one stores the dropped messages. The ledger is compacted periodically, and a
staged batch is deleted once all four have committed it, so the listing and read cost per trigger
stays bounded over time.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from curbflow import schemas
from curbflow.functions.amounts import Amount
from curbflow.functions.times import HOUR, window_start_micros
from curbflow.losses import log_dropped_count
from curbflow.operators.frames import empty_frame
from curbflow.plans.messages import REJECTED, STATUS, decode_trips
from curbflow.plans.metrics import METRIC_INPUTS, METRIC_KEYS
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.sources.topics import MessageSource
from curbflow.streaming.handover import StagingBuffer
from curbflow.streaming.messages import add_window_metrics
from curbflow.streaming.runtime import StreamJob, StreamSettings

LEDGER = "ledger"
SORTED_MESSAGES = "sorted-messages"
LOST_MESSAGES = "lost-messages"
COUNTED, LATE = "counted", "late"

_COUNT_COLUMNS = ("received", REJECTED, LATE, COUNTED)
_DROP_REASON_SCHEMA = schemas.struct_of(
    reason=schemas.TEXT, field=schemas.TEXT, **{STATUS: schemas.TEXT}
)
_DROPPED_SCHEMA = StructType([*schemas.MESSAGE_SCHEMA, *_DROP_REASON_SCHEMA])
_CLASSIFIED_SCHEMA = StructType(
    [
        *_DROPPED_SCHEMA,
        *(schemas.TRIP_SCHEMA[name] for name in (*METRIC_KEYS, *METRIC_INPUTS)),
    ]
)
_PERIOD_SCHEMA = schemas.struct_of(
    delivery_start=schemas.TIME,
    **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG),
    late_revenue=schemas.DOUBLE,
    pending=schemas.LONG,
)


def start_accounted_metrics(
    spark: SparkSession, source: MessageSource, settings: StreamSettings
) -> StreamJob:
    return AuditLedger(spark, settings).start(source)


class AuditLedger:
    """Records message counts in one row per batch.

    If `detailed_batches` is set, all but that many recent batches are rolled up by hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        fold_every: int = 30,
        detailed_batches: int | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._detailed_batches = detailed_batches
        self._entries = IncrementalAggregateTable(
            spark,
            settings.folder(LEDGER),
            self._fold,
            fold_every,
            settings.keep_versions,
        )
        self._sorted = StagingBuffer(
            spark, settings.folder(SORTED_MESSAGES), _CLASSIFIED_SCHEMA
        )

    def start(self, source: MessageSource) -> StreamJob:
        """Run `start_sorting` and write the three metric folders and `lost-messages/status=...`."""
        job = self.start_sorting(source)
        if not self._settings.live:
            job.wait()
        consumers = [LOST_MESSAGES, *(table.folder for table in schemas.METRIC_TABLES)]
        staged_df = self._sorted.stream(job, consumers)
        is_counted = col(STATUS) == COUNTED
        dropped_df = staged_df.filter(~is_counted)[_DROPPED_SCHEMA.names]
        retention = self._settings.decoded_retention
        job.append_parquet(
            dropped_df, LOST_MESSAGES, partition_by=STATUS, retention=retention
        )
        return add_window_metrics(
            job, staged_df.filter(is_counted), schemas.METRIC_TABLES
        )

    def start_sorting(self, source: MessageSource) -> StreamJob:
        """Only classify and count messages, leaving them staged for the next `start` to write."""
        messages = source.stream(self._spark).withColumn("raw", col("payload"))
        decoded_df = decode_trips(
            messages, max_clock_lead=self._settings.max_clock_lead
        )
        return StreamJob(self._spark, self._settings).for_each_batch(
            decoded_df, LEDGER, self._account
        )

    def read(self, period_micros: int) -> DataFrame:
        """Return message counts per period, grouping batches by their earliest arrival time.

        If older batches are rolled up by hour, `period_micros` should span a whole number of hours.
        """
        if not self._entries.next_number():
            return empty_frame(self._spark, _PERIOD_SCHEMA)
        period_start = timestamp_micros(
            window_start_micros("first_arrived_at", period_micros)
        ).alias("delivery_start")
        totals = _aggregate_entries(
            self._entries.unfolded().filter(col("received") > 0), period_start
        )
        revenue = Amount.stored("late_revenue").number()
        return totals.withColumn("late_revenue", revenue).select(_PERIOD_SCHEMA.names)

    def lost_messages(self) -> DataFrame:
        """Return the rejected and late messages with their payloads."""
        return self._spark.read.schema(_DROPPED_SCHEMA).parquet(
            self._settings.folder(LOST_MESSAGES)
        )

    def _account(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._entries.next_number():
            return
        # Entry metadata holds the post-batch watermark and the counts of the few open windows.
        watermark, prev_open_counts = (
            json.loads(self._entries.last()[1]) if batch_id else (None, [])
        )
        window_duration = self._settings.window
        status = col(STATUS)
        window_end = (
            window_start_micros("start_time", window_duration) + window_duration
        )
        drop_status = when(status == REJECTED, REJECTED).when(
            window_end <= watermark, LATE
        )
        payload = when(drop_status.isNotNull(), col("raw"))
        audit_columns = {
            STATUS: coalesce(drop_status, lit(COUNTED)),
            "payload": payload,
        }

        with self._sorted.adding(
            batch_id, batch_df.withColumns(audit_columns)
        ) as staged_df:
            max_event_time = F.max(unix_micros("start_time"))
            next_watermark = greatest(
                max_event_time - self._settings.lateness, lit(watermark)
            )
            dropped_counts = (count_if(status == kind) for kind in (REJECTED, LATE))
            watermark, rejected_count, late_count = staged_df.agg(
                next_watermark, *dropped_counts
            ).first()
            pending_df = staged_df.filter(
                (status == COUNTED) & (window_end > watermark)
            )
            open_counts = Counter(
                {end: count for end, count in prev_open_counts if end > watermark}
            )
            open_counts.update(dict(pending_df.groupBy(window_end).count().collect()))
            entry = staged_df.agg(
                lit(batch_id).cast("long").alias("batch"),
                F.min("arrived_at").alias("first_arrived_at"),
                F.count("*").alias("received"),
                *(
                    count_if(status == kind).alias(kind)
                    for kind in (REJECTED, LATE, COUNTED)
                ),
                Amount.of(when(status == LATE, col("price")))
                .sum()
                .as_column("late_revenue"),
                lit(open_counts.total()).cast("long").alias("pending"),
            )
            self._entries.add(
                batch_id, entry, json.dumps([watermark, list(open_counts.items())])
            )
        log_dropped_count(
            rejected_count, f"messages were rejected in batch {batch_id}."
        )
        log_dropped_count(late_count, f"messages came too late in batch {batch_id}.")

    def _fold(self, entries: DataFrame) -> DataFrame:
        if self._detailed_batches is None:
            return entries.hint("rebalance")
        is_recent = col("batch") >= self._entries.next_number() - self._detailed_batches
        hour = window_start_micros("first_arrived_at", HOUR).alias("hour")
        recent_batch_id = when(is_recent, col("batch")).alias("own")
        return _aggregate_entries(entries, hour, recent_batch_id).select(
            entries.columns
        )


def _aggregate_entries(entries: DataFrame, *keys: Column) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.max("batch").alias("batch"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        Amount.stored("late_revenue").sum().as_column("late_revenue"),
        max_by("pending", "batch").alias("pending"),
    )
