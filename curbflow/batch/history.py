"""Load and publish the trip history, and backfill metrics from it."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbflow import schemas
from curbflow.batch.upkeep import sync_metric_folders
from curbflow.plans import history as plans
from curbflow.plans.trips import get_current_trips
from curbflow.session import run_concurrently
from curbflow.sources.topics import MessageSink
from curbflow.sources.versioned import VersionedTable


class PublishResult(NamedTuple):
    """A publish's sequence `number`, the history's earliest start time in microseconds (`first`),
    and the count of rows that are never published because they have no start time (`left_out`).
    """

    number: int | None
    first: int | None
    left_out: int


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "trip_date")


def load(raw_history: DataFrame, table: VersionedTable) -> int:
    """Parse and store the history, partitioned by date. Returns the count of null start times."""
    table.replace(plans.with_trip_date(plans.parse_history(raw_history)))
    return table.read().filter(col("trip_date").isNull()).count()


def upsert_deliveries(trips: DataFrame, table: VersionedTable) -> None:
    """Upsert each trip's latest delivery. A revision may move a trip to another date partition."""
    latest = get_current_trips(trips, *schemas.TRIP_SCHEMA.names[1:]).select(
        *schemas.TRIP_SCHEMA.names
    )
    table.merge(plans.with_trip_date(latest), ["trip_id"], keys_can_move=True)


def publish(
    raw_history: DataFrame,
    topic: MessageSink,
    start: datetime | None = None,
    end: datetime | None = None,
    label: str = "",
) -> PublishResult:
    """Append trips with a start time in [`start`, `end`) to a topic, ordered by start time."""
    history = filtered = plans.parse_history(raw_history)
    if start:
        filtered = filtered.filter(col("start_time") >= start)
    if end:
        filtered = filtered.filter(col("start_time") < end)
    (min_start_micros, _, dropped_count), publish_number = run_concurrently(
        raw_history.sparkSession,
        lambda: plans.get_time_extent(history),
        lambda: topic.publish(plans.build_ordered_messages(filtered), label),
    )
    return PublishResult(publish_number, min_start_micros, dropped_count)


def backfill(raw_history: DataFrame, root: str) -> int:
    """Backfill metrics under `root`. Returns the count of rows dropped for a null start time."""
    history = plans.parse_history(raw_history)
    dropped_count, _ = run_concurrently(
        raw_history.sparkSession,
        history.filter(col("start_time").isNull()).count,
        lambda: sync_metric_folders(history, root),
    )
    return dropped_count
