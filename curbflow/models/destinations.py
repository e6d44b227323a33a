"""Destination prediction at pickup time.

A destination's score combines its trip frequency for the origin, for the passenger and for the
(passenger, origin) pair. A location the passenger has never visited can only rank in the top k if
it is in the top k for the origin or the city. Limiting candidates to those locations and the
passenger's visited locations therefore gives the same result as scoring every location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from curbflow.operators.frames import all_present, union_all
from curbflow.operators.latest import top_per_group
from curbflow.operators.skew import skew_join
from curbflow.plans.trips import get_current_trips
from curbflow.session import run_concurrently, materialize

NUM_SUGGESTIONS = 3

_CONTEXT_COLUMNS = ("passenger_id", "origin")
# Shares based on n trips are weighted by n / (n + prior) to avoid overfitting to a single trip.
_ORIGIN_PRIOR = 5.0
_PLACE_PRIOR = 8.0
_HABIT_PRIOR = 4.0
_CITY_WEIGHT = 0.05


def select_usable_trips(trips: DataFrame) -> DataFrame:
    columns = ("passenger_id", "start_time", "start_location_id", "end_location_id")
    df = (
        get_current_trips(trips, *columns)
        .filter(all_present(*columns))
        .select("trip_id", *columns)
    )
    return df.withColumnsRenamed(
        {"start_location_id": "origin", "end_location_id": "place"}
    )


def suggest_destinations(history: DataFrame, pickups: DataFrame) -> DataFrame:
    """Add `choice_1` to `choice_3` to `pickups`, which must have `passenger_id` and `origin`."""
    spark = history.sparkSession
    trip_counts = materialize(
        history.groupBy(*_CONTEXT_COLUMNS, "place").agg(count("*").alias("trips"))
    )
    # Both endpoints count as visits, but only once if the origin equals the destination.
    endpoints = explode(array_distinct(array("origin", "place")))
    visits = trip_counts.select("passenger_id", endpoints.alias("place"), "trips")
    city_shares, origin_shares, passenger_shares, context_shares, contexts = (
        run_concurrently(
            spark,
            lambda: materialize(_compute_city_shares(trip_counts)),
            lambda: materialize(
                _compute_conditional_shares(
                    trip_counts, ["origin"], _ORIGIN_PRIOR, "from_origin"
                )
            ),
            lambda: materialize(
                _compute_conditional_shares(
                    visits, ["passenger_id"], _PLACE_PRIOR, "known"
                )
            ),
            lambda: materialize(
                _compute_conditional_shares(
                    trip_counts, list(_CONTEXT_COLUMNS), _HABIT_PRIOR, "habit"
                )
            ),
            lambda: materialize(pickups.select(*_CONTEXT_COLUMNS).distinct()),
        )
    )
    top_citywide = [
        row["place"]
        for row in city_shares.orderBy(desc("city"), "place").head(NUM_SUGGESTIONS)
    ]
    popularity_order = [_popularity_score().desc(), asc("place")]
    top_by_origin = top_per_group(
        origin_shares.join(city_shares, "place"),
        ["origin"],
        popularity_order,
        NUM_SUGGESTIONS,
    )
    # Join fan-out is limited: a passenger has at most one context and one place per location.
    candidates = union_all(
        [
            contexts.withColumn("place", explode(lit(top_citywide).cast("array<int>"))),
            contexts.join(top_by_origin.select("origin", "place"), "origin"),
            contexts.join(passenger_shares, "passenger_id"),
            contexts.join(context_shares, list(_CONTEXT_COLUMNS)),
        ]
    )
    is_not_origin = col("place") != col("origin")
    personal_score = _zero_if_null("habit") + when(
        is_not_origin, _zero_if_null("known")
    ).otherwise(0.0)
    scored = (
        candidates.groupBy(*_CONTEXT_COLUMNS, "place")
        .agg(F.max("known").alias("known"), F.max("habit").alias("habit"))
        .join(city_shares, "place")
        .join(origin_shares, ["origin", "place"], "left")
        .withColumn("score", _popularity_score() + personal_score)
    )
    top_candidates = top_per_group(
        scored, _CONTEXT_COLUMNS, [desc("score"), asc("place")], NUM_SUGGESTIONS
    )
    suggestions = top_candidates.groupBy(*_CONTEXT_COLUMNS).agg(
        *(
            F.max(when(col("position") == rank, col("place"))).alias(f"choice_{rank}")
            for rank in range(1, NUM_SUGGESTIONS + 1)
        )
    )
    return skew_join(pickups, materialize(suggestions), _CONTEXT_COLUMNS, "left")


def _compute_city_shares(trip_counts: DataFrame) -> DataFrame:
    """Return each destination's share of all trips in the `city` column."""
    share = F.sum("trips") / trip_counts.agg(F.sum("trips")).scalar()
    return trip_counts.groupBy("place").agg(share.alias("city"))


def _compute_conditional_shares(
    trip_counts: DataFrame, keys: list[str], prior: float, output_column: str
) -> DataFrame:
    """Return each location's smoothed share of the trips in each group defined by `keys`."""
    counts = trip_counts.groupBy(*keys, "place").agg(F.sum("trips").alias("trips"))
    totals = trip_counts.groupBy(*keys).agg(F.sum("trips").alias("total"))
    share = col("trips") / (col("total") + prior)
    return counts.join(totals, keys).select(*keys, "place", share.alias(output_column))


def _zero_if_null(name: str) -> Column:
    return coalesce(name, lit(0.0))


def _popularity_score() -> Column:
    return _zero_if_null("from_origin") + _CITY_WEIGHT * col("city")
