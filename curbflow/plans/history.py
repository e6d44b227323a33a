"""Parse, time-slice and sort the trip history export, and reconcile it with the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    xxhash64,
)

from curbflow import schemas
from curbflow.functions.times import WINDOW, floor_to, parse_instant
from curbflow.operators.frames import all_present, expand_range, union_all
from curbflow.plans.messages import FIELD_READERS, encode_trips, parse_json_fields
from curbflow.plans.trips import ARRIVAL_ORDER

# Columns that must match between the history and the feed for a trip to reconcile.
_COMPARED_COLUMNS = (
    "driver_id",
    "passenger_id",
    *schemas.ROUTE_KEYS,
    "distance_km",
    "duration_min",
    "price",
)


def parse_history(export: DataFrame) -> DataFrame:
    """Parse the export's `start_time` as a timestamp. Unparseable values become null."""
    return export.withColumn("start_time", parse_instant(col("start_time")))


def with_trip_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_date", to_date("start_time"))


def get_time_extent(history: DataFrame) -> tuple[int | None, int | None, int]:
    """Return the min and max start time in microseconds, and the count of null start times."""
    start = unix_micros("start_time")
    return tuple(
        history.agg(F.min(start), F.max(start), count_if(start.isNull())).first()
    )


def time_slice_start(
    time_col: str, anchor_micros: int | None, slice_length: int = WINDOW
) -> Column:
    """Return a timestamp's slice start in microseconds, with slices aligned to `anchor_micros`."""
    anchor = lit(anchor_micros).cast("long")
    return anchor + floor_to(unix_micros(time_col) - anchor, slice_length)


def count_trips_per_slice(history: DataFrame, slice_length: int = WINDOW) -> DataFrame:
    """Count trips per slice from the earliest to the latest start time, including empty slices."""
    min_start, max_start, _ = get_time_extent(history)
    slice_starts = history.select(
        time_slice_start("start_time", min_start, slice_length).alias("slice")
    ).dropna()
    counts = slice_starts.groupBy("slice").agg(count("*").alias("trip_count"))
    zero_row = history.sparkSession.range(1).select(
        lit(0).cast("long").alias("trip_count")
    )
    zero_counts = expand_range(
        zero_row, "slice", lit(min_start), lit(max_start), slice_length
    )
    return (
        union_all([counts, zero_counts])
        .groupBy("slice")
        .agg(F.sum("trip_count").alias("trip_count"))
        .select(
            timestamp_micros("slice").alias("slice_start"),
            timestamp_micros(col("slice") + slice_length).alias("slice_end"),
            "trip_count",
        )
    )


def build_ordered_messages(history: DataFrame) -> DataFrame:
    """Encode trips that have a start time as messages, globally sorted by ascending start time."""
    # The tie-breaker spreads skewed start times and duplicate rows across several partitions.
    tie_breaker = xxhash64(spark_partition_id(), *history.columns)
    sorted_trips = (
        history.filter(col("start_time").isNotNull())
        .withColumn("_tie_break", tie_breaker)
        .repartitionByRange("start_time", "_tie_break")
        .sortWithinPartitions("start_time")
    )
    return encode_trips(sorted_trips).select("payload")


def annotate_messages(messages: DataFrame, anchor_micros: int | None) -> DataFrame:
    """Annotate published messages with their trip id, start time and slice start."""
    schema = schemas.struct_of(trip_id=schemas.TEXT, start_time=schemas.TIME)
    return parse_json_fields(messages, "payload", schema, FIELD_READERS).select(
        timestamp_micros(time_slice_start("start_time", anchor_micros)).alias(
            "slice_start"
        ),
        "trip_id",
        "start_time",
        "payload",
    )


def reconcile(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Classify trips on dates both sides cover as 'same', 'differs', 'only_history' or 'only_feed'.

    Every history row for a trip is compared with that trip's latest feed record.
    """
    values = struct(*_COMPARED_COLUMNS)
    history, trips = (
        with_trip_date(df.filter(all_present("trip_id", "start_time")))
        for df in (history, trips)
    )
    history_dates, feed_dates = (
        df.select("trip_date").distinct() for df in (history, trips)
    )
    shared_dates = history_dates.join(feed_dates, "trip_date")
    feed_record = struct(*ARRIVAL_ORDER, values.alias("values"))
    combined = union_all(
        [
            history.select("trip_id", "trip_date", values.alias("stored")),
            trips.select("trip_id", "trip_date", feed_record.alias("fed")),
        ]
    )
    # One row per calendar date is small enough to broadcast at any scale.
    comparable = combined.join(broadcast(shared_dates), "trip_date", "semi")
    latest_values = F.max("fed")["values"]
    status = (
        when(count("fed") == 0, "only_history")
        .when(count("stored") == 0, "only_feed")
        .when(
            (F.min("stored") == latest_values) & (F.max("stored") == latest_values),
            "same",
        )
        .otherwise("differs")
    )
    return comparable.groupBy("trip_id").agg(
        count("stored").alias("history_rows"),
        count("fed").alias("feed_rows"),
        status.alias("status"),
    )
