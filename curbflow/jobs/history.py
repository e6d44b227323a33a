"""Jobs that load, replay and reconcile the trip history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from curbflow.batch import history as procedures
from curbflow.functions.times import read_moment
from curbflow.losses import log_dropped_count
from curbflow.operators.upsert import ACTION_COLUMN
from curbflow.plans import history as plans
from curbflow.plans.lookups import Lookup
from curbflow.plans.metrics import union_metric_tables
from curbflow.schemas import METRIC_TABLES, PASSENGER_METRICS, TRIP_SCHEMA
from curbflow.session import resolve_output_dir
from curbflow.sources.files import FileSystem
from curbflow.sources.metric_folders import read_metrics
from curbflow.sources.tables import check_schema, read_table
from curbflow.sources.topics import TextFolderTopic
from curbflow.streaming.messages import start_trip_metrics
from curbflow.streaming.runtime import StreamSettings
from curbflow.streaming.topic_audit import audit_topic

_UNPUBLISHED_MESSAGE = "history rows without a readable start time weren't published."


def history_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the history export into a typed table partitioned by date."""
    check_schema(spark, data_dir, "trip_history")
    table = procedures.history_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/history"
    )
    invalid_count = procedures.load(read_table(spark, data_dir, "trip_history"), table)
    log_dropped_count(invalid_count, "history rows have no readable start time.")
    return table.read()


def history_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical trips per five-minute interval from the first trip, to size a backfill."""
    return plans.count_trips_per_slice(
        plans.parse_history(read_table(spark, data_dir, "trip_history"))
    )


def history_publish(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the history to a topic for replay, as JSON messages ordered by start time."""
    topic = TextFolderTopic(f"{resolve_output_dir(spark, output_dir)}/topic")
    result = procedures.publish(read_table(spark, data_dir, "trip_history"), topic)
    log_dropped_count(result.left_out, _UNPUBLISHED_MESSAGE)
    return plans.annotate_messages(topic.read(spark, result.number), result.first)


def topic_live_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cuts: Sequence[str] = ("2025-03-01 08:02:30", "2025-03-02 18:02:30"),
) -> DataFrame:
    """Publish to a topic while the metrics job consumes it, and audit message counts per window.

    The history is split into batches at the start times in `cuts`. The live job catches up after
    each batch except the last, which is published while the job is stopped. The job then resumes,
    and a separate job audits the whole topic.
    """
    settings = StreamSettings(resolve_output_dir(spark, output_dir))
    topic = TextFolderTopic(settings.folder("topic"))
    raw_history = read_table(spark, data_dir, "trip_history")
    *live_ranges, offline_range = pairwise(
        [None, *sorted(map(read_moment, cuts)), None]
    )

    def publish(
        start: datetime | None, end: datetime | None
    ) -> procedures.PublishResult:
        return procedures.publish(
            raw_history, topic, start, end, label=f"{start} to {end}"
        )

    live_settings = replace(settings, live=True, output_every="100 milliseconds")
    with start_trip_metrics(spark, topic, live_settings) as job:
        for bounds in live_ranges:
            publish(*bounds)
            job.catch_up()
    log_dropped_count(publish(*offline_range).left_out, _UNPUBLISHED_MESSAGE)
    start_trip_metrics(spark, topic, settings).wait()
    return audit_topic(spark, topic, settings)


def history_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill all three metric tables from the history in batch mode, finalizing every window."""
    root = resolve_output_dir(spark, output_dir)
    invalid_count = procedures.backfill(
        read_table(spark, data_dir, "trip_history"), root
    )
    log_dropped_count(
        invalid_count, "history rows without a readable start time weren't backfilled."
    )
    return union_metric_tables(
        {table: read_metrics(spark, root, table) for table in METRIC_TABLES}
    )


def history_to_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    passenger_id: str = "P00001",
    start: str | None = "2025-03-01 06:02:30",
    end: str | None = None,
) -> DataFrame:
    """Run end to end: publish the history, stream it into metrics and look up one passenger."""
    lookup = Lookup.of_passenger(passenger_id, start, end)
    root = FileSystem(spark).unused(f"{resolve_output_dir(spark, output_dir)}/replay")
    topic = TextFolderTopic(f"{root}/topic")
    procedures.publish(read_table(spark, data_dir, "trip_history"), topic)
    start_trip_metrics(spark, topic, StreamSettings(root), [PASSENGER_METRICS]).wait()
    return lookup.in_rows(read_metrics(spark, root, PASSENGER_METRICS))


def history_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming trips into the history by trip ID so that backfills include revisions."""
    table = procedures.history_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/history"
    )
    if not table.exists():
        procedures.load(read_table(spark, data_dir, "trip_history"), table)
    procedures.upsert_deliveries(read_table(spark, data_dir, "trips"), table)
    return table.read(with_action=True).select(*TRIP_SCHEMA.names, ACTION_COLUMN)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or mismatched trips between the history and the feed."""
    history = plans.parse_history(read_table(spark, data_dir, "trip_history"))
    return plans.reconcile(history, read_table(spark, data_dir, "trips"))
