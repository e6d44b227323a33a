"""Unrounded metrics by four segments: driver, passenger, region and vehicle type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, inline, lit, struct

from curbflow.functions.amounts import Amount, is_finite
from curbflow.functions.times import WINDOW, format_duration
from curbflow.plans.metrics import window_bounds
from curbflow.schemas import DEFAULT_VEHICLE, DOUBLE, LONG, TEXT, TIME, struct_of

# Maps each segment to its key column.
SEGMENTS = {
    "driver": "driver_id",
    "passenger": "passenger_id",
    "region": "region",
    "vehicle": "vehicle_type",
}

SEGMENT_METRICS_SCHEMA = struct_of(
    segment=TEXT,
    segment_key=TEXT,
    count=LONG,
    avg_duration=DOUBLE,
    total_distance=DOUBLE,
    total_price=DOUBLE,
    window_start=TIME,
    window_end=TIME,
)

# Maps each stored sum to its source column.
_SUM_SOURCE_COLUMNS = {
    "duration_sum": "duration_min",
    "distance_sum": "distance_km",
    "price_sum": "price",
}


def explode_segments(
    df: DataFrame, segments: Mapping[str, str | Column] = SEGMENTS
) -> DataFrame:
    """Explode each row into one row per segment, adding `segment` and `segment_key`."""
    segment_structs = [
        struct(lit(name).alias("segment"), _cast_to_string(key).alias("segment_key"))
        for name, key in segments.items()
    ]
    return df.select("*", inline(array(*segment_structs)))


def segment_metrics(
    segmented: DataFrame, time_column: str, window: int = WINDOW
) -> DataFrame:
    """Compute count, mean duration, total distance and total price per segment, key and window.

    `segmented` is the output of `explode_segments` and is windowed on `time_column`. Rows without
    measures only advance a stream's watermark, and windows with no other rows are dropped.
    """
    return (
        segmented.groupBy(
            "segment", "segment_key", F.window(time_column, format_duration(window))
        )
        .agg(
            count("duration_min").alias("count"),
            avg("duration_min").alias("avg_duration"),
            F.sum("distance_km").alias("total_distance"),
            F.sum("price").alias("total_price"),
        )
        .filter(col("count") > 0)
        .select("*", *window_bounds())
        .drop("window")
    )


def partial_totals(trips: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates (a count and three sums) per segment and key."""
    valid_trips = trips.filter(
        is_finite("duration_min") & is_finite("distance_km") & is_finite("price")
    )
    segment_keys = {
        **SEGMENTS,
        "region": "start_location_id",
        "vehicle": coalesce("vehicle_type", lit(DEFAULT_VEHICLE)),
    }
    return (
        explode_segments(valid_trips, segment_keys)
        .groupBy("segment", "segment_key")
        .agg(
            count("*").alias("count"),
            *(
                Amount.of(measure).sum().as_column(name)
                for name, measure in _SUM_SOURCE_COLUMNS.items()
            ),
        )
    )


def add_totals(partials: DataFrame) -> DataFrame:
    """Merge partial totals from any number of increments into one row per segment and key."""
    sums = (Amount.stored(name).sum().as_column(name) for name in _SUM_SOURCE_COLUMNS)
    return partials.groupBy("segment", "segment_key").agg(
        F.sum("count").alias("count"), *sums
    )


def finalize_totals(totals: DataFrame) -> DataFrame:
    """Convert stored totals to metrics. The mean is over all rows, not a mean of earlier means."""
    return totals.select(
        "segment",
        "segment_key",
        "count",
        (Amount.stored("duration_sum").number() / col("count")).alias("avg_duration"),
        Amount.stored("distance_sum").number().alias("total_distance"),
        Amount.stored("price_sum").number().alias("total_price"),
    )


def _cast_to_string(key: str | Column) -> Column:
    return (col(key) if isinstance(key, str) else key).cast("string")
