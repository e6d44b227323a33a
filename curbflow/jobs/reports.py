"""Reports on drivers, demand, routes, passengers and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.batch import upkeep
from curbflow.plans import demand, drivers, passengers, revenue, routes, sketches
from curbflow.session import resolve_output_dir
from curbflow.sources.tables import read_table


def top_drivers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten drivers by revenue for each day."""
    return drivers.rank_top_earners(read_table(spark, data_dir, "trips"))


def driver_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing-hour and day-to-date aggregates to each driver window."""
    return drivers.compute_trailing_activity(read_table(spark, data_dir, "trips"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts and compute utilization per shift."""
    return drivers.sessionize_shifts(read_table(spark, data_dir, "trips"))


def driver_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize driver repositioning between trips, with idle time and distance driven empty."""
    trips = read_table(spark, data_dir, "trips")
    return drivers.summarize_repositioning(
        trips, read_table(spark, data_dir, "locations")
    )


def driver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips per driver, which suggest shared rides, shared logins or bad data."""
    return drivers.find_overlapping_trips(read_table(spark, data_dir, "trips"))


def idle_driver_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle driver supply with pickups per location and five-minute window."""
    return drivers.compute_idle_supply(read_table(spark, data_dir, "trips"))


def location_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly pickup series per location, with a week-over-week comparison."""
    trips = read_table(spark, data_dir, "trips")
    return demand.build_hourly_series(trips, read_table(spark, data_dir, "locations"))


def location_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departures with arrivals to find locations with a vehicle surplus or shortage."""
    return demand.compute_flow_balance(read_table(spark, data_dir, "trips"))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute pickup spikes relative to each location's trailing-hour baseline."""
    return demand.detect_spikes(read_table(spark, data_dir, "trips"))


def active_trips_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active trip count and peak concurrency per five-minute window."""
    return demand.build_active_timeline(read_table(spark, data_dir, "trips"))


def top_routes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five busiest routes per hour and compare them with the previous hour."""
    return routes.rank_busiest_routes(read_table(spark, data_dir, "trips"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles by route and time of day."""
    return routes.compute_duration_percentiles(read_table(spark, data_dir, "trips"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusual fares using a per-route baseline that is robust to outliers."""
    return routes.find_fare_outliers(read_table(spark, data_dir, "trips"))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per route and day that could have shared a vehicle."""
    return routes.count_poolable_trips(read_table(spark, data_dir, "trips"))


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for daily passenger cohorts."""
    return passengers.retention(read_table(spark, data_dir, "trips"))


def passenger_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return passengers.compute_rfm_scores(read_table(spark, data_dir, "trips"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, passengers and revenue by day, origin and vehicle type, with subtotals."""
    return revenue.cube(read_table(spark, data_dir, "trips"))


def surge_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and when surge pricing applies, and how much revenue it adds."""
    return revenue.compute_surge_premium(read_table(spark, data_dir, "trips"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct passengers and drivers per day and origin."""
    return sketches.estimate_active_users(read_table(spark, data_dir, "trips"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail quantiles of price, distance, duration and ingestion lag."""
    return sketches.estimate_daily_quantiles(read_table(spark, data_dir, "trips"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers, passengers and routes with a disproportionate share of all trips."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "trips"))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct passengers per origin over the trailing week from stored daily sketches."""
    path = f"{resolve_output_dir(spark, output_dir)}/daily-reach"
    sketch_table = upkeep.daily_reach_table(spark, path)
    upkeep.merge_new_deliveries(
        read_table(spark, data_dir, "trips"), sketch_table, sketches.daily_reach
    )
    return sketches.estimate_weekly_reach(sketch_table.read())
