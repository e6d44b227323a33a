"""Data quality and latency jobs for the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.batch.sorting import write_by_outcome
from curbflow.plans import lateness, quality
from curbflow.plans.trips import get_latest_versions
from curbflow.session import resolve_output_dir
from curbflow.sources.tables import read_table


def trips_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and revised records, keeping the latest version of each trip."""
    return get_latest_versions(read_table(spark, data_dir, "trips"))


def trip_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split trips into valid and quarantined records, and count failures per day and rule."""
    validated = quality.validate_trips(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "locations")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/checked-trips"
    return quality.count_failures_per_day(
        write_by_outcome(validated, path, quality.VERDICT)
    )


def late_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that would be dropped as late if the watermark advanced after every row."""
    return lateness.find_watermark_drops(read_table(spark, data_dir, "trips"))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data each candidate watermark delay would drop, to help tune the delay."""
    return lateness.compute_drops_per_delay(read_table(spark, data_dir, "trips"))


def clock_ahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose clock skew closed windows early, and the trips dropped as a result."""
    return lateness.find_clock_skewed_trips(read_table(spark, data_dir, "trips"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival time with event time per five-minute window to reveal outages and lag."""
    return lateness.compute_feed_health(read_table(spark, data_dir, "trips"))
