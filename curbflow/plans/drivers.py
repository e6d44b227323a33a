"""Driver metrics: earnings, shifts, idle time and repositioning.

Fleet accounts run many concurrent trips and can skew the table arbitrarily, so every step that
processes a driver's trips in order uses `OrderedScan`.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hypot,
    inline,
    lag,
    least,
    lit,
    struct,
    timestamp_micros,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from curbflow.functions.amounts import Amount, finite, total
from curbflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW,
    floor_to,
    micros_between,
    window_start_micros,
)
from curbflow.operators.frames import all_present
from curbflow.operators.latest import top_per_group
from curbflow.operators.ordered import OrderedScan, max_before, min_after, sum_before
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize

_TRIP_ORDER = ("start_time", "offset_id")


def rank_top_earners(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each day's top drivers by revenue, with their share of the daily total."""
    earnings = materialize(
        get_current_trips(trips, "driver_id", "start_time", "price")
        .filter(all_present("driver_id", "start_time"))
        .groupBy(to_date("start_time").alias("trip_date"), "driver_id")
        .agg(
            count("*").alias("trip_count"), Amount.of("price").sum().as_column("earned")
        )
    )
    revenue = Amount.stored("earned")
    daily_totals = earnings.groupBy("trip_date").agg(
        revenue.sum().number().alias("earned_by_all")
    )
    driver_totals = earnings.withColumn("earned", revenue.number())
    top_earners = top_per_group(
        driver_totals, ["trip_date"], [desc("earned"), asc("driver_id")], limit
    )
    return top_earners.join(daily_totals, "trip_date").select(
        "trip_date",
        "position",
        "driver_id",
        "trip_count",
        col("earned").alias("total_revenue"),
        try_divide("earned", "earned_by_all").alias("revenue_share"),
    )


def compute_trailing_activity(trips: DataFrame) -> DataFrame:
    """Compute trailing-hour and day-to-date totals for each driver's active windows."""
    activity = (
        trips.filter(col("start_time").isNotNull())
        .groupBy("driver_id", window_start_micros("start_time").alias("window"))
        .agg(
            count("*").alias("trip_count"), Amount.of("price").sum().as_column("earned")
        )
    )
    # After aggregation a driver has at most 288 rows per day, regardless of trip count.
    driver_window = Window.partitionBy("driver_id").orderBy("window")
    trailing_hour = driver_window.rangeBetween(WINDOW - HOUR, 0)
    day_to_date = Window.partitionBy("driver_id", floor_to(col("window"), DAY)).orderBy(
        "window"
    )
    revenue = Amount.stored("earned")
    activity = activity.select(
        "*",
        revenue.sum(trailing_hour).as_column("hour"),
        revenue.sum(day_to_date).as_column("day"),
    )
    return activity.select(
        "driver_id",
        timestamp_micros("window").alias("window_start"),
        "trip_count",
        F.sum("trip_count").over(trailing_hour).alias("hour_trips"),
        Amount.stored("hour").number().alias("hour_revenue"),
        Amount.stored("day").number().alias("day_revenue"),
        timestamp_micros(lag("window").over(driver_window)).alias(
            "previous_window_start"
        ),
    )


def sessionize_shifts(trips: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Sessionize trips into shifts at gaps over `max_gap` and compute each shift's utilization."""
    gap = micros_between("busy_until", "start_time")
    new_shift_start = when(gap.isNull() | (gap > max_gap), col("start_time"))
    sessionized = (
        OrderedScan.of(
            _get_valid_driver_trips(trips, "price"), ["driver_id"], _TRIP_ORDER
        )
        .add(busy_until=max_before("end_time"))
        .add(last_opening=max_before(new_shift_start))
        .rows()
    )
    # Only the part of a trip that doesn't overlap earlier trips adds busy time.
    non_overlap_micros = micros_between(
        greatest("start_time", "busy_until"), "end_time"
    )
    busy_micros = F.sum(greatest(non_overlap_micros, lit(0)))
    return (
        sessionized.groupBy(
            "driver_id", coalesce(new_shift_start, "last_opening").alias("shift_start")
        )
        .agg(
            F.max("end_time").alias("shift_end"),
            count("*").alias("trip_count"),
            total("price").alias("total_revenue"),
            (busy_micros / MINUTE).alias("busy_minutes"),
            busy_micros.alias("busy"),
        )
        .withColumn(
            "utilization",
            try_divide("busy", micros_between("shift_start", "shift_end")),
        )
        .drop("busy")
    )


def summarize_repositioning(
    trips: DataFrame, locations: DataFrame, max_gap: int = HOUR
) -> DataFrame:
    """Compute move count, mean gap and empty distance by drop-off and next pickup location."""
    gap = micros_between("end_time", "next.start_time")
    moves = (
        _with_next_trip(trips)
        .filter(gap.between(0, max_gap))
        .select(
            col("end_location_id").alias("from_location_id"),
            col("next.start_location_id").alias("to_location_id"),
            gap.alias("gap"),
        )
        .dropna()
        .groupBy("from_location_id", "to_location_id")
        .agg(count("*").alias("moves"), (avg("gap") / MINUTE).alias("avg_gap_minutes"))
    )
    enriched = moves
    for side in ("from", "to"):
        coordinates = locations.select(
            col("location_id").alias(f"{side}_location_id"),
            finite("x_km").alias(f"{side}_x"),
            finite("y_km").alias(f"{side}_y"),
        )
        enriched = enriched.join(coordinates, f"{side}_location_id", "left")
    distance = hypot(col("to_x") - col("from_x"), col("to_y") - col("from_y"))
    return enriched.select(*moves.columns, (col("moves") * distance).alias("empty_km"))


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find trips that overlap others by the same driver, and count overlaps from other origins.

    To avoid a self-join, a trip's overlap count is the number of trips that start before it ends,
    minus those that end at or before its start, minus itself. This is computed over all of the
    driver's trips, and again over those with the same origin.
    """
    valid_trips = _get_valid_driver_trips(trips, "start_location_id").filter(
        col("end_time") > col("start_time")
    )

    def build_event(time_col: str, by_origin: bool) -> Column:
        return struct(
            lit(by_origin).alias("by_origin"),
            when(lit(by_origin), col("start_location_id")).alias("origin"),
            col(time_col).alias("time"),
            # On ties, ends sort before starts so back-to-back trips don't count as overlapping.
            lit(int(time_col == "start_time")).alias("starts"),
        )

    event_structs = [
        build_event(*args)
        for args in product(("start_time", "end_time"), (False, True))
    ]
    events = valid_trips.select(
        "trip_id", "driver_id", "offset_id", inline(array(*event_structs))
    )
    keys = ["driver_id", "by_origin", "origin"]
    order = ["time", "starts", "offset_id"]
    running_counts = (
        OrderedScan.of(events, keys, order)
        .add(started=sum_before("starts"), ended=sum_before(1 - col("starts")))
        .rows()
    )
    signed_count = when(col("starts") == 1, -col("ended")).otherwise(col("started"))
    total_overlaps = F.sum(when(~col("by_origin"), signed_count)) - 1
    same_origin_overlaps = F.sum(when(col("by_origin"), signed_count)) - 1
    return (
        running_counts.groupBy("trip_id", "driver_id")
        .agg(
            total_overlaps.alias("overlapping_trips"),
            (total_overlaps - same_origin_overlaps).alias("from_elsewhere"),
        )
        .filter(col("overlapping_trips") > 0)
    )


def compute_idle_supply(trips: DataFrame, idle_timeout: int = 30 * MINUTE) -> DataFrame:
    """Count idle drivers at the start of each window and pickups during it, per location.

    A driver is idle at the drop-off location until their next trip starts, up to `idle_timeout`.
    """
    idle_start = unix_micros("end_time")
    idle_end = least(idle_start + idle_timeout, unix_micros("next.start_time"))
    first_window = floor_to(idle_start + WINDOW - 1, WINDOW)

    def build_event(location: Column, window: Column, is_idle: bool) -> Column:
        return struct(
            location.alias("location_id"),
            window.alias("window"),
            lit(is_idle).alias("idle"),
        )

    events = [
        build_event(
            col("start_location_id"), window_start_micros("start_time"), is_idle=False
        )
    ]
    for offset in range(0, idle_timeout, WINDOW):
        idle_location = when(first_window + offset < idle_end, col("end_location_id"))
        events.append(build_event(idle_location, first_window + offset, is_idle=True))
    return (
        _with_next_trip(trips)
        .select(inline(array(*events)))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", timestamp_micros("window").alias("window_start"))
        .agg(
            count_if("idle").alias("idle_drivers"),
            count_if(~col("idle")).alias("pickups"),
        )
    )


def _get_valid_driver_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Return current trips that have a driver and don't end before they start."""
    df = get_current_trips(trips, "driver_id", "start_time", "end_time", *columns)
    return df.filter(
        col("driver_id").isNotNull() & (col("end_time") >= col("start_time"))
    )


def _with_next_trip(trips: DataFrame) -> DataFrame:
    """Add a `next` struct with the start time and location of the driver's next trip."""
    scan = OrderedScan.of(
        _get_valid_driver_trips(trips, *ROUTE_KEYS).drop("trip_id"),
        ["driver_id"],
        _TRIP_ORDER,
    )
    return scan.add(next=min_after(struct(*_TRIP_ORDER, "start_location_id"))).rows()
