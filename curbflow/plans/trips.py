"""Deduplicate deliveries into trips. The feed contains both duplicates and revisions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from curbflow.operators.latest import latest_per_key
from curbflow.schemas import TRIP_WITH_VEHICLE_SCHEMA

ARRIVAL_ORDER = ("arrived_at", "offset_id")

# The valid range of each measure for model training. Zero is always excluded.
PLAUSIBLE_RANGES = {
    "distance_km": (0, 100),
    "duration_min": (0, 180),
    "price": (0, 300),
    "surge_multiplier": (1, 5),
}


def is_plausible(*measures: str) -> Column:
    """Check that all `measures` are nonzero and within range. Null and NaN don't pass."""
    conditions = (
        col(name).between(*PLAUSIBLE_RANGES[name]) & (col(name) != 0)
        for name in measures
    )
    return reduce(and_, conditions)


def get_current_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Return `trip_id`, `offset_id` and `columns` from the latest delivery of each trip.

    Deliveries without a trip id are dropped. Filter after this step, not before it, or a stale
    delivery may be returned in place of a revision that the filter removed.
    """
    with_trip_id = trips.filter(col("trip_id").isNotNull())
    deliveries = with_trip_id.select("trip_id", *ARRIVAL_ORDER, *columns)
    return latest_per_key(deliveries, ["trip_id"], ARRIVAL_ORDER).drop("arrived_at")


def get_latest_versions(trips: DataFrame) -> DataFrame:
    """Return each trip's latest delivery, its delivery count and whether its price ever changed.

    Deliveries without a trip id can't be deduplicated, so each is kept as a separate trip.
    """
    # Wrap the price in a struct so that min and max don't skip nulls.
    price = struct("price")
    fallback_key = when(col("trip_id").isNull(), col("offset_id"))
    return latest_per_key(
        trips.withColumn("_unmatched", fallback_key),
        ["trip_id", "_unmatched"],
        ARRIVAL_ORDER,
        deliveries=count("*"),
        first_arrived_at=F.min("arrived_at"),
        revised=F.min(price) != F.max(price),
    ).select(
        "offset_id",
        *TRIP_WITH_VEHICLE_SCHEMA.names,
        "deliveries",
        "first_arrived_at",
        "revised",
    )
