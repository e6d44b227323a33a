"""Match each drop-off in the stream to the same driver's next pickup at that location.

A stream-stream join would be skewed: one task would pair every drop-off of a shared fleet login
with all of its nearby pickups. Instead, each batch is unioned with the pending events and sorted by
time, and a single `OrderedScan` finds the next pickups. Pending events are checkpointed per batch,
so a retried batch starts from the same state and its output is written only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from curbflow import schemas
from curbflow.functions.times import MINUTE, SECOND
from curbflow.losses import log_dropped_count
from curbflow.operators.frames import all_present, empty_frame
from curbflow.operators.ordered import OrderedScan, min_after
from curbflow.session import run_concurrently
from curbflow.sources.increments import NumberedTableLog
from curbflow.streaming.runtime import StreamJob, StreamSettings

NEXT_PICKUPS = "next-pickups"
_OPEN_EVENTS = "next-pickups-open"

_EVENT_SCHEMA = schemas.struct_of(
    offset_id=schemas.LONG,
    driver_id=schemas.TEXT,
    location_id=schemas.INT,
    time=schemas.LONG,
    is_pickup=schemas.INT,
)
_MATCH_SCHEMA = schemas.struct_of(
    offset_id=schemas.LONG,
    driver_id=schemas.TEXT,
    end_location_id=schemas.INT,
    next_offset_id=schemas.LONG,
    wait_seconds=schemas.DOUBLE,
)


def start_next_pickups(
    trips: DataFrame, settings: StreamSettings, max_wait: int = 15 * MINUTE
) -> StreamJob:
    """Append each drop-off once, when no more pickups within `max_wait` of it can arrive."""
    spark = trips.sparkSession
    state_log = NumberedTableLog(spark, settings.checkpoint(_OPEN_EVENTS))
    match_log = NumberedTableLog(spark, settings.folder(NEXT_PICKUPS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            state_log.read([batch_id - 1])
            if batch_id
            else empty_frame(spark, _EVENT_SCHEMA)
        )
        finalized_df, pending_df = _finalize_matches(
            _trips_to_events(batch_df), state_df, max_wait, settings.lateness
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: match_log.add(batch_id, finalized_df),
            lambda: state_log.add(batch_id, pending_df),
        )
        # Retain the previous batch's state in case this batch is retried.
        state_log.expire(before=batch_id + 1 - max(settings.keep_versions, 2))

    return StreamJob(spark, settings).for_each_batch(trips, NEXT_PICKUPS, process_batch)


def read_next_pickups(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    match_log = NumberedTableLog(spark, settings.folder(NEXT_PICKUPS))
    return (
        match_log.read(match_log.numbers())
        if match_log.numbers()
        else empty_frame(spark, _MATCH_SCHEMA)
    )


def _trips_to_events(trips: DataFrame) -> DataFrame:
    """Emit a pickup per trip, plus a drop-off if it has an end location and a positive duration."""

    def build_event(location_col: str, time_col: str, is_pickup: int) -> Column:
        return struct(
            col(location_col).alias("location_id"),
            unix_micros(time_col).alias("time"),
            lit(is_pickup).alias("is_pickup"),
        )

    has_valid_dropoff = col("end_location_id").isNotNull() & (
        col("end_time") > col("start_time")
    )
    events = array(
        build_event("start_location_id", "start_time", 1),
        when(has_valid_dropoff, build_event("end_location_id", "end_time", 0)),
    )
    return (
        trips.filter(all_present("driver_id", "start_time"))
        .select("offset_id", "driver_id", inline(events))
        .filter(col("time").isNotNull())
    )


def _finalize_matches(
    new_events: DataFrame, state_df: DataFrame, max_wait: int, lateness: int
) -> tuple[DataFrame, DataFrame]:
    """Return the finalized drop-offs and the pending events to keep as state for the next batch."""
    event_time = col("time")
    is_pickup = col("is_pickup") == 1
    events = new_events.withColumn("carried", lit(False)).unionByName(
        state_df.withColumn("carried", lit(True))
    )
    # Drop-offs sort first on ties, so a pickup with the same timestamp can match.
    scan = OrderedScan.of(
        events, ["driver_id", "location_id"], ["time", "is_pickup", "offset_id"]
    )

    # Events before the watermark are finalized and evicted. The latest pickup always stays in
    # state, so the previous batch's watermark can be derived from the state.
    pickup_watermark = when(is_pickup, event_time - max_wait - lateness)
    watermark_aggs = F.max(pickup_watermark), F.max(
        when(col("carried"), pickup_watermark)
    )
    watermark, prev_watermark = scan.rows().agg(*watermark_aggs).first()
    is_late = coalesce(~is_pickup & (event_time < prev_watermark), lit(False))
    late_count = 0 if prev_watermark is None else scan.rows().filter(is_late).count()
    log_dropped_count(
        late_count, "drop-offs came after their pickups had been forgotten."
    )

    matched_df = scan.add(
        next=min_after(when(is_pickup, struct("time", "offset_id")))
    ).rows()
    wait_micros = col("next.time") - event_time
    finalized_df = matched_df.filter(
        ~is_pickup & (event_time < watermark) & ~is_late
    ).select(
        "offset_id",
        "driver_id",
        col("location_id").alias("end_location_id"),
        when(wait_micros <= max_wait, col("next.offset_id")).alias("next_offset_id"),
        when(wait_micros <= max_wait, wait_micros / SECOND).alias("wait_seconds"),
    )
    return finalized_df, scan.rows().filter(event_time >= watermark).select(
        *_EVENT_SCHEMA.names
    )
