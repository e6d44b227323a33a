"""Batch jobs that compute arrival-time metrics for one segment each, finalizing every window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.messages import accepted, decode_segment_rows
from curbflow.plans.segments import SEGMENTS, explode_segments, segment_metrics
from curbflow.sources.tables import read_table


def segment_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages by driver and five-minute arrival window.

    The metrics are message count, mean duration, distance and price.
    """
    return _metrics(spark, data_dir, "driver")


def segment_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages by passenger and five-minute arrival window.

    The metrics are message count, mean duration, distance and price.
    """
    return _metrics(spark, data_dir, "passenger")


def segment_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages by origin and five-minute arrival window.

    The metrics are message count, mean duration, distance and price.
    """
    return _metrics(spark, data_dir, "region")


def segment_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages by vehicle type and five-minute arrival window.

    The metrics are message count, mean duration, distance and price.
    """
    return _metrics(spark, data_dir, "vehicle")


def _metrics(spark: SparkSession, data_dir: str, segment: str) -> DataFrame:
    valid_df = accepted(
        decode_segment_rows(read_table(spark, data_dir, "trip_messages"))
    )
    key_column = SEGMENTS[segment]
    metrics = segment_metrics(
        explode_segments(valid_df, {segment: key_column}), "arrived_at"
    )
    return metrics.drop("segment").withColumnRenamed("segment_key", key_column)
