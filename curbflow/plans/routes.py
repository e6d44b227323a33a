"""Route-level reports. A route is a directed origin-destination pair."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    least,
    struct,
    timestamp_micros,
    to_date,
    when,
)

from curbflow.functions.amounts import MILLION, is_finite, millionths, total
from curbflow.functions.times import HOUR, MINUTE, micros_between, window_start_micros
from curbflow.operators.frames import all_present
from curbflow.operators.latest import top_per_group
from curbflow.operators.ordered import OrderedScan, max_before, min_after
from curbflow.operators.quantiles import MEDIAN, exact_quantiles
from curbflow.operators.skew import skew_join
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize

_HOURS_PER_DAY_PART = 6


def rank_busiest_routes(trips: DataFrame, limit: int = 5) -> DataFrame:
    """Return each hour's busiest routes, with their rank among all routes in the previous hour.

    This avoids ranking every route in an hour. The previous rank is one plus the number of routes
    that ranked higher in that hour, and is computed only for the top routes.
    """
    sort_key = struct((-col("trip_count")).alias("fewer"), *ROUTE_KEYS)
    hourly = materialize(
        trips.filter(all_present("start_time", *ROUTE_KEYS))
        .groupBy(window_start_micros("start_time", HOUR).alias("hour"), *ROUTE_KEYS)
        .agg(count("*").alias("trip_count"), total("price").alias("total_revenue"))
    )
    top_routes = materialize(top_per_group(hourly, ["hour"], [sort_key], limit))
    previous_hour = hourly.select(
        (col("hour") + HOUR).alias("hour"), *ROUTE_KEYS, sort_key.alias("then")
    )
    matched_routes = top_routes.join(previous_hour, ["hour", *ROUTE_KEYS]).select(
        "hour", "position", "then"
    )
    previous_sort_keys = previous_hour.select("hour", col("then").alias("rival"))
    previous_ranks = (
        skew_join(previous_sort_keys, materialize(matched_routes), ["hour"])
        .filter(col("rival") <= col("then"))
        .groupBy("hour", "position")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    return top_routes.join(previous_ranks, ["hour", "position"], "left").select(
        timestamp_micros("hour").alias("hour_start"),
        "position",
        *ROUTE_KEYS,
        "trip_count",
        "total_revenue",
        "previous_position",
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration per route and six-hour part of the day."""
    day_part = floor(hour("start_time") / _HOURS_PER_DAY_PART).cast("int")
    valid_trips = (
        get_current_trips(trips, "start_time", *ROUTE_KEYS, "duration_min")
        .filter(all_present("start_time", *ROUTE_KEYS))
        .filter(is_finite("duration_min") & (col("duration_min") > 0))
        .withColumn("day_part", day_part)
    )
    quantiles = {"p50_min": MEDIAN, "p90_min": Fraction(9, 10)}
    return (
        exact_quantiles(
            valid_trips, [*ROUTE_KEYS, "day_part"], "duration_min", quantiles
        )
        .withColumnRenamed("value_count", "trip_count")
        .withColumn("slowdown", col("p90_min") / col("p50_min"))
    )


def find_fare_outliers(
    trips: DataFrame, threshold: int = 10, min_trips: int = 5
) -> DataFrame:
    """Find trips priced over `threshold` median absolute deviations (MAD) from the route median."""
    fares = materialize(
        get_current_trips(trips, *ROUTE_KEYS, "price")
        .select("trip_id", *ROUTE_KEYS, millionths("price").alias("fare"))
        .dropna()
    )
    medians = exact_quantiles(fares, ROUTE_KEYS, "fare", {"median": MEDIAN})
    medians = materialize(
        medians.filter(col("value_count") >= min_trips).drop("value_count")
    )
    deviations = materialize(
        skew_join(fares, medians, ROUTE_KEYS).withColumn(
            "off", F.abs(col("fare") - col("median"))
        )
    )
    route_mads = exact_quantiles(deviations, ROUTE_KEYS, "off", {"spread": MEDIAN})
    return (
        skew_join(
            deviations, materialize(route_mads.filter(col("spread") > 0)), ROUTE_KEYS
        )
        .filter(col("off") > threshold * col("spread"))
        .select(
            "trip_id",
            *ROUTE_KEYS,
            (col("fare") / MILLION).alias("price"),
            (col("median") / MILLION).alias("median_price"),
            (col("spread") / MILLION).alias("spread"),
            ((col("fare") - col("median")) / col("spread")).alias("score"),
        )
    )


def count_poolable_trips(trips: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Count trips that start within `max_gap` of another driver's trip, per date and route.

    This avoids a self-join. Sorted by start time, a route's trips form runs with the same driver,
    and a trip's nearest candidates are the trips immediately before and after its run.
    """
    sort_columns = ("start_time", "offset_id")
    current_trips = get_current_trips(
        trips, "driver_id", "start_time", *ROUTE_KEYS, "distance_km"
    )
    current_trips = current_trips.filter(
        all_present("driver_id", "start_time", *ROUTE_KEYS)
    ).drop("trip_id")
    trip_struct = struct(*sort_columns, "driver_id")
    other_driver_start = {
        side: when(
            col(f"{side}.driver_id") != col("driver_id"), col(f"{side}.start_time")
        )
        for side in ("previous", "next")
    }
    # Keep the two look-ahead aggregates adjacent so that they share a sort.
    with_neighbors = (
        OrderedScan.of(current_trips, ROUTE_KEYS, sort_columns)
        .add(previous=max_before(trip_struct), next=min_after(trip_struct))
        .add(
            after_run=min_after(other_driver_start["next"]),
            before_run=max_before(other_driver_start["previous"]),
        )
        .rows()
    )
    nearest_gap = least(
        micros_between(
            coalesce(other_driver_start["previous"], "before_run"), "start_time"
        ),
        micros_between("start_time", coalesce(other_driver_start["next"], "after_run")),
    )
    is_poolable = nearest_gap <= max_gap
    return with_neighbors.groupBy(
        to_date("start_time").alias("trip_date"), *ROUTE_KEYS
    ).agg(
        count("*").alias("trip_count"),
        count_if(is_poolable).alias("poolable_count"),
        total(when(is_poolable, col("distance_km"))).alias("poolable_km"),
    )
