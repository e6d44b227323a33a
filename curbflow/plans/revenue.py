"""Revenue by date, origin and vehicle type, and the premium from surge pricing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    hour,
    lit,
    to_date,
    when,
)

from curbflow.functions.amounts import Amount, is_finite
from curbflow.functions.times import is_weekend
from curbflow.operators.frames import join_on
from curbflow.operators.skew import repartition_by_size
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import DEFAULT_VEHICLE
from curbflow.session import materialize


def cube(trips: DataFrame) -> DataFrame:
    """Compute totals for every combination of date, origin and vehicle type, with all subtotals.

    `level` is the grouping ID bitmask, with 4, 2 and 1 set when the respective dimension is rolled
    up. It distinguishes a subtotal from a group whose dimension value is null.
    """
    dimensions = ("trip_date", "start_location_id", "vehicle_type")
    input_columns = (
        "start_time",
        *dimensions[1:],
        "passenger_id",
        "distance_km",
        "price",
    )
    facts = materialize(
        get_current_trips(trips, *input_columns).select(
            to_date("start_time").alias("trip_date"),
            "start_location_id",
            coalesce("vehicle_type", lit(DEFAULT_VEHICLE)).alias("vehicle_type"),
            *input_columns[3:],
        )
    )
    level = grouping_id().cast("int").alias("level")
    # Pre-aggregate, because the cube expands each input row into eight.
    base_totals = facts.groupBy(*dimensions).agg(
        count("*").alias("trips"),
        Amount.of("distance_km").sum().as_column("distance"),
        Amount.of("price").sum().as_column("revenue"),
    )
    totals = base_totals.cube(*dimensions).agg(
        level,
        F.sum("trips").alias("trip_count"),
        Amount.stored("distance").sum().number().alias("total_distance"),
        Amount.stored("revenue").sum().number().alias("total_revenue"),
    )
    join_keys = ["level", *dimensions]
    passenger_count = coalesce("passengers", lit(0))
    return join_on(
        totals, _count_passengers_per_group(facts, dimensions), join_keys, "left"
    ).select(
        *join_keys,
        "trip_count",
        passenger_count.alias("passengers"),
        "total_distance",
        "total_revenue",
    )


def _count_passengers_per_group(
    facts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the exact distinct passenger count for each cube group that has passengers.

    Rows are partitioned by passenger before being exploded to every grouping level. This avoids
    shuffling the exploded rows and makes the per-partition distinct counts additive.
    """
    row_count = facts.count()
    levels = range(2 ** len(dimensions))
    memberships = facts.select("passenger_id", *dimensions).filter(
        col("passenger_id").isNotNull()
    )
    # Deduplicate first to limit skew: at most one row per group reaches a passenger's partition.
    memberships = repartition_by_size(
        memberships, row_count, *memberships.columns
    ).distinct()
    rolled_up = {
        name: when(col("level").bitwiseAND(2**bit) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    # Unlike `cube`, `explode` preserves the partitioning by passenger in the query plan.
    return (
        repartition_by_size(memberships, row_count * len(levels), "passenger_id")
        .withColumn("level", explode(lit(list(levels))))
        .withColumns(rolled_up)
        .distinct()
        .groupBy("level", *dimensions)
        .agg(count("*").alias("passengers"))
    )


def compute_surge_premium(trips: DataFrame) -> DataFrame:
    """Compute surge frequency and premium revenue by origin, weekend flag and hour of day."""
    price = col("price")
    surge = col("surge_multiplier")
    return (
        get_current_trips(
            trips, "start_time", "start_location_id", "price", "surge_multiplier"
        )
        .filter(col("start_time").isNotNull())
        .filter(is_finite(price) & (price >= 0) & is_finite(surge) & (surge >= 1))
        .groupBy(
            "start_location_id",
            is_weekend("start_time").alias("weekend"),
            hour("start_time").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("trip_count"),
            count_if(surge > 1).alias("surged_trips"),
            avg(surge).alias("avg_surge"),
            F.sum(price).alias("total_revenue"),
            F.sum(price - price / surge).alias("premium"),
        )
    )
