"""Graph analytics on the location and driver-passenger networks formed by trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)

from curbflow.functions.amounts import is_finite
from curbflow.operators import graphs
from curbflow.operators.communities import detect_communities, modularity
from curbflow.operators.frames import all_present
from curbflow.operators.quantiles import MEDIAN, exact_quantiles
from curbflow.operators.skew import skew_join
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize


def rank_locations(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score locations with PageRank on the route graph, weighted by trip count."""
    return graphs.pagerank(materialize(_build_route_edges(trips)), damping).select(
        col("node").alias("location_id"),
        col("out_weight").alias("out_trips"),
        col("in_weight").alias("in_trips"),
        "score",
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path times between locations, weighting each route by median duration."""
    valid_trips = trips.filter(is_finite("duration_min") & (col("duration_min") > 0))
    valid_trips = valid_trips.filter(col("start_location_id") != col("end_location_id"))
    medians = exact_quantiles(
        valid_trips, ROUTE_KEYS, "duration_min", {"minutes": MEDIAN}
    )
    edges = materialize(
        medians.select(*ROUTE_KEYS, "minutes").toDF("src", "dst", "weight")
    )
    return (
        graphs.shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct"), ["src", "dst"], "left")
        .toDF("from_location_id", "to_location_id", "best_minutes", "direct_minutes")
    )


def detect_service_areas(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Group locations into areas by community detection, labeling each with its minimum ID."""
    routes = _build_route_edges(trips).filter(col("src") != col("dst"))
    for endpoint in ("src", "dst"):
        routes = routes.join(
            locations.select(col("location_id").alias(endpoint)), endpoint, "semi"
        )
    edges = materialize(
        graphs.symmetrize_edges(routes)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    members = materialize(detect_communities(edges))
    area_ids = members.groupBy("community").agg(F.min("node").alias("area_id"))
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("trip_ends")
    )
    return (
        members.join(area_ids, "community")
        .join(degrees, "node")
        .select(
            col("node").alias("location_id"),
            "trip_ends",
            "area_id",
            lit(modularity(edges, members)).cast("double").alias("modularity"),
        )
    )


def detect_rings(
    trips: DataFrame, min_trips: int = 3, share_denominator: int = 5
) -> DataFrame:
    """Find connected components of drivers and passengers who repeatedly ride together.

    Each ring is labeled with its minimum driver ID. A pair is linked if it shares at least
    `min_trips` trips, making up at least 1/`share_denominator` of the passenger's trips. This
    bounds each passenger's degree, so passengers can be projected to edges between their drivers
    and only the much smaller driver graph has to be searched.
    """
    pair_counts = materialize(
        get_current_trips(trips, "driver_id", "passenger_id")
        .filter(all_present("driver_id", "passenger_id"))
        .groupBy("driver_id", "passenger_id")
        .agg(count("*").alias("together"))
    )
    ride_counts = materialize(
        pair_counts.groupBy("passenger_id").agg(F.sum("together").alias("rides"))
    )
    linked_passengers = materialize(
        skew_join(
            pair_counts.filter(col("together") >= min_trips),
            ride_counts,
            ["passenger_id"],
        )
        .filter(col("together") * share_denominator >= col("rides"))
        .groupBy("passenger_id")
        .agg(
            F.min("driver_id").alias("src"), collect_list("driver_id").alias("drivers")
        )
    )
    edges = linked_passengers.select("src", explode("drivers").alias("dst"))
    passengers = linked_passengers.select(lit("passenger"), "passenger_id", "src")
    drivers = edges.select("dst").distinct().select(lit("driver"), "dst", "dst")
    members = passengers.union(drivers).toDF("role", "member_id", "node")
    components = graphs.connected_components(edges)
    ring_members = materialize(
        skew_join(members, components, ["node"], "left").select(
            "role", "member_id", coalesce("component", "node").alias("component")
        )
    )
    is_driver = col("role") == "driver"
    summaries = ring_members.groupBy("component").agg(
        F.min(when(is_driver, col("member_id"))).alias("ring_id"),
        count_if(is_driver).alias("ring_drivers"),
        count_if(~is_driver).alias("ring_passengers"),
    )
    return skew_join(ring_members, materialize(summaries), ["component"]).drop(
        "component"
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(all_present(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )
