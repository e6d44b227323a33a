"""Demand metrics: pickups, drop-offs and active trips by location and time.

The window functions here run on counts pre-aggregated by location and period, so partition size
depends on the time range rather than the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from curbflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW,
    floor_to,
    truncate_to_hour,
    window_start_micros,
)
from curbflow.operators.frames import all_present, expand_range
from curbflow.operators.ordered import OrderedScan, max_before, sum_before
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize

# Added to the baseline variance so a single pickup at a low-volume location isn't a spike.
_VARIANCE_FLOOR = 0.25


def count_pickups(trips: DataFrame, period: int) -> DataFrame:
    """Count current trips by pickup `location_id` and `period` start time."""
    return (
        get_current_trips(trips, "start_time", "start_location_id")
        .filter(all_present("start_time", "start_location_id"))
        .groupBy(
            col("start_location_id").alias("location_id"),
            window_start_micros("start_time", period).alias("period"),
        )
        .agg(count("*").alias("pickups"))
    )


def build_hourly_series(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a zero-filled hourly pickup series per listed location, with week-over-week change."""
    counts = materialize(
        count_pickups(trips, HOUR).join(locations, "location_id", "semi")
    )
    min_period, max_period = counts.agg(F.min("period"), F.max("period")).first()
    location_names = locations.select("location_id", "location_name").repartition(
        "location_id"
    )
    grid = expand_range(
        location_names, "period", lit(min_period), lit(max_period), HOUR
    )
    series = grid.join(counts, ["location_id", "period"], "left").fillna(
        0, subset=["pickups"]
    )
    location_window = Window.partitionBy("location_id").orderBy("period")
    week_before = lag("pickups", 7 * DAY // HOUR).over(location_window)
    return series.select(
        "location_id",
        "location_name",
        timestamp_micros("period").alias("hour_start"),
        "pickups",
        week_before.alias("pickups_week_before"),
        (try_divide("pickups", week_before) - 1).alias("week_change"),
    )


def detect_spikes(
    trips: DataFrame, threshold: float = 4.0, lookback: int = HOUR
) -> DataFrame:
    """Find windows with pickups over `threshold` Poisson std devs above the trailing mean."""
    counts = materialize(count_pickups(trips, WINDOW))
    (min_period,) = counts.agg(F.min("period")).first()
    trailing_window = (
        Window.partitionBy("location_id")
        .orderBy("period")
        .rangeBetween(-lookback, -WINDOW)
    )
    baseline = coalesce(F.sum("pickups").over(trailing_window), lit(0)) / (
        lookback // WINDOW
    )
    score = (col("pickups") - col("baseline")) / sqrt(col("baseline") + _VARIANCE_FLOOR)
    has_full_lookback = col("period") - lookback >= lit(min_period)
    return (
        counts.withColumn("baseline", baseline)
        .filter(has_full_lookback & (score > threshold))
        .select(
            col("location_id").alias("start_location_id"),
            timestamp_micros("period").alias("window_start"),
            "pickups",
            "baseline",
            score.alias("score"),
        )
    )


def compute_flow_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per location and hour, with the day's cumulative net inflow."""

    def build_event(location_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(location_col).alias("location_id"),
            truncate_to_hour(time_col).alias("hour_start"),
            lit(is_arrival).alias("arrives"),
        )

    events = array(
        build_event("start_location_id", "start_time", is_arrival=False),
        build_event("end_location_id", "end_time", is_arrival=True),
    )
    day_to_date = Window.partitionBy("location_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        get_current_trips(trips, "start_time", "end_time", *ROUTE_KEYS)
        .select(inline(events))
        .filter(all_present("location_id", "hour_start"))
        .groupBy("location_id", "hour_start")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_inflow", col("arrivals") - col("departures"))
        .withColumn("day_balance", F.sum("net_inflow").over(day_to_date))
    )


def build_active_timeline(trips: DataFrame) -> DataFrame:
    """Compute active trips per window (at its start, at peak and in total) and trip minutes.

    Uses a sweep line: the active count is constant between consecutive start or end events. Those
    intervals are split into windows, so a long trip costs no more than a short one.
    """

    def build_event(time_col: str, delta: int) -> Column:
        return struct(unix_micros(time_col).alias("until"), lit(delta).alias("change"))

    change_points = (
        get_current_trips(trips, "start_time", "end_time")
        .filter(col("end_time") > col("start_time"))
        .select(
            inline(array(build_event("start_time", 1), build_event("end_time", -1)))
        )
        .groupBy("until")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") < 0).alias("ending")
        )
    )
    since = col("since")
    until = col("until")
    active = col("active")
    intervals = (
        OrderedScan.of(change_points, [], ["until"])
        .add(since=max_before("until"), active=sum_before("change"))
        .rows()
        .filter(active > 0)
    )
    segments = expand_range(
        intervals, "window", floor_to(since, WINDOW), until - 1, WINDOW
    )
    start = col("window")
    end = col("window") + WINDOW
    overlap_minutes = (least(until, end) - greatest(since, start)) / MINUTE
    # A trip that overlaps a window either ends inside it or is still active at its end.
    overlapping_trips = when(until < end, col("ending")).otherwise(active)
    return segments.groupBy(timestamp_micros(start).alias("window_start")).agg(
        F.max(when(since <= start, active).otherwise(0)).alias("active_at_start"),
        F.max(active).alias("peak_active"),
        F.sum(overlapping_trips).alias("touching_trips"),
        F.sum(overlap_minutes * active).alias("trip_minutes"),
    )
