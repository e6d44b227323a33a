"""Graph analytics jobs over trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans import network
from curbflow.sources.tables import read_table


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the steady-state distribution of vehicles."""
    return network.rank_locations(read_table(spark, data_dir, "trips"))


def location_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between locations, including pairs with no direct trip."""
    return network.compute_travel_times(read_table(spark, data_dir, "trips"))


def driver_passenger_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect potential fraud rings of drivers and passengers who repeatedly ride together."""
    return network.detect_rings(read_table(spark, data_dir, "trips"))


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into service areas that minimize cross-area trips."""
    trips = read_table(spark, data_dir, "trips")
    return network.detect_service_areas(trips, read_table(spark, data_dir, "locations"))
