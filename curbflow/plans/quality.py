"""Data quality validation rules for typed trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    to_date,
    when,
)

from curbflow.functions.amounts import MILLION, is_finite, millionths
from curbflow.functions.times import MINUTE, micros_between
from curbflow.operators.frames import all_present
from curbflow.operators.skew import skew_join
from curbflow.plans.trips import ARRIVAL_ORDER
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize

RULES = (
    "missing_id",
    "missing_time",
    "bad_measure",
    "ends_before_start",
    "duration_mismatch",
    "unknown_location",
    "repeated_trip",
)
VERDICT = "verdict"
CLEAN = "clean"
QUARANTINE = "quarantine"


def validate_trips(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `broken_rules` and a `verdict`: 'clean' if no rule is violated, else 'quarantine'."""
    first_deliveries = (
        trips.filter(col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("deliveries")
        )
        .filter(col("deliveries") > 1)
        .select("trip_id", col("first.offset_id").alias("_first_offset"))
    )
    joined = skew_join(trips, materialize(first_deliveries), ["trip_id"], "left")
    for key in ROUTE_KEYS:
        known_locations = locations.select(col("location_id").alias(f"_listed_{key}"))
        joined = joined.join(known_locations, col(key) == col(f"_listed_{key}"), "left")
    conditions = _build_violation_conditions()
    violations = array_compact(array(*(when(conditions[rule], rule) for rule in RULES)))
    return joined.select(*trips.columns, violations.alias("broken_rules")).withColumn(
        VERDICT, when(size("broken_rules") == 0, CLEAN).otherwise(QUARANTINE)
    )


def count_failures_per_day(validated_trips: DataFrame) -> DataFrame:
    """Count checked and failed rows per arrival date and rule."""
    return (
        validated_trips.groupBy(to_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("checked_rows"),
            *(
                count_if(array_contains("broken_rules", rule)).alias(rule)
                for rule in RULES
            ),
        )
        .unpivot(["arrival_date", "checked_rows"], list(RULES), "rule", "failed_rows")
        .select("arrival_date", "rule", "checked_rows", "failed_rows")
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. A null result is not a violation."""

    def is_blank(name: str) -> Column:
        return coalesce(name, lit("")) == ""

    def is_invalid(name: str) -> Column:
        return col(name).isNull() | ~is_finite(name) | (col(name) < 0)

    elapsed_micros = micros_between("start_time", "end_time")
    reported_micros = millionths("duration_min") * (MINUTE / MILLION)
    return {
        "missing_id": is_blank("trip_id")
        | is_blank("driver_id")
        | is_blank("passenger_id"),
        "missing_time": ~all_present("start_time", "end_time"),
        "bad_measure": is_invalid("distance_km")
        | is_invalid("duration_min")
        | is_invalid("price"),
        "ends_before_start": elapsed_micros < 0,
        "duration_mismatch": F.abs(reported_micros - elapsed_micros) > MINUTE,
        "unknown_location": ~all_present(*(f"_listed_{key}" for key in ROUTE_KEYS)),
        "repeated_trip": col("offset_id") != col("_first_offset"),
    }
