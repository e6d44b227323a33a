"""Batch jobs that decode and inspect raw trip messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.batch.sorting import write_by_outcome
from curbflow.plans import messages
from curbflow.session import resolve_output_dir
from curbflow.sources.tables import read_table


def trips_decode(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode messages into typed trips, quarantining invalid messages with their payloads."""
    raw = read_table(spark, data_dir, "trip_messages").select("offset_id", "payload")
    decoded = messages.decode_trips(raw, require_start_time=False)
    path = f"{resolve_output_dir(spark, output_dir)}/decoded-trips"
    return messages.accepted(write_by_outcome(decoded, path, messages.STATUS))


def trips_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trip record as a JSON message for republishing."""
    trips = read_table(spark, data_dir, "trips")
    return messages.encode_trips(trips).select("offset_id", "payload")


def segment_decode(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode messages into segment rows, quarantining invalid messages with their payloads."""
    raw = read_table(spark, data_dir, "trip_messages").select("offset_id", "payload")
    path = f"{resolve_output_dir(spark, output_dir)}/decoded-segment-rows"
    decoded = write_by_outcome(messages.decode_segment_rows(raw), path, messages.STATUS)
    return messages.accepted(decoded)


def message_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages the metric jobs reject, with the reason, so they can be repaired."""
    rejected = messages.rejected(
        messages.decode_trips(read_table(spark, data_dir, "trip_messages"))
    )
    path = f"{resolve_output_dir(spark, output_dir)}/quarantine"
    return write_by_outcome(rejected, path, "reason").select(*rejected.columns)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their JSON types per day to detect producer schema drift."""
    return messages.profile_schema_drift(read_table(spark, data_dir, "trip_messages"))
