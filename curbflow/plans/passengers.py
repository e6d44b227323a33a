"""Passenger cohort retention and RFM (recency, frequency, monetary value) scoring."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    lit,
    to_date,
    unix_date,
    unix_micros,
)

from curbflow.functions.amounts import total
from curbflow.operators.frames import all_present, expand_range
from curbflow.operators.quantiles import exact_quantiles
from curbflow.plans.trips import get_current_trips
from curbflow.session import materialize


def retention(trips: DataFrame) -> DataFrame:
    """Compute daily retention for passenger cohorts defined by first trip date."""
    # The collected list has at most one entry per date, so it stays small even for shared accounts.
    activity = materialize(
        trips.filter(all_present("passenger_id", "start_time"))
        .select("passenger_id", unix_date(to_date("start_time")).alias("day"))
        .distinct()
        .groupBy("passenger_id")
        .agg(F.min("day").alias("cohort"), collect_list("day").alias("days"))
        .select("cohort", explode("days").alias("day"))
        .groupBy("cohort", "day")
        .agg(count("*").alias("active_passengers"))
    )
    (last_day,) = activity.agg(F.max("day")).first()
    cohorts = activity.filter(col("day") == col("cohort")).select(
        "cohort", col("active_passengers").alias("cohort_size")
    )
    return (
        expand_range(cohorts, "day", col("cohort"), lit(last_day), 1)
        .join(activity, ["cohort", "day"], "left")
        .fillna(0, subset=["active_passengers"])
        .select(
            date_from_unix_date("cohort").alias("cohort_date"),
            (col("day") - col("cohort")).cast("int").alias("day_offset"),
            "cohort_size",
            "active_passengers",
            (col("active_passengers") / col("cohort_size")).alias("retention"),
        )
    )


def compute_rfm_scores(trips: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each passenger's recency, frequency and spending from 1 to `num_buckets`.

    A score is one plus the number of exact quantile boundaries below the value. Ties therefore
    get the same score, and only the few boundaries have to be sent to the executors.
    """
    passengers = materialize(
        get_current_trips(trips, "passenger_id", "start_time", "price")
        .filter(all_present("passenger_id", "start_time"))
        .groupBy("passenger_id")
        .agg(
            F.max("start_time").alias("last_start_time"),
            count("*").alias("trip_count"),
            total("price").alias("spent"),
        )
    )
    rfm_inputs = {
        "recency_score": unix_micros("last_start_time").cast("double"),
        "frequency_score": col("trip_count").cast("double"),
        "spend_score": col("spent"),
    }
    values = passengers.select(*(expr.alias(name) for name, expr in rfm_inputs.items()))
    probabilities = {
        f"step_{step}": Fraction(step, num_buckets) for step in range(1, num_buckets)
    }
    unpivoted = values.unpivot([], list(rfm_inputs), "score", "value")
    quantiles = exact_quantiles(unpivoted, ["score"], "value", probabilities)
    boundaries = {
        row["score"]: [row[step] for step in probabilities]
        for row in quantiles.collect()
    }

    def build_score(name: str) -> Column:
        exceeded = [
            (rfm_inputs[name] > boundary).cast("int")
            for boundary in boundaries.get(name, [])
        ]
        return sum(exceeded, lit(1)).alias(name)

    return passengers.select(
        "passenger_id",
        "last_start_time",
        "trip_count",
        col("spent").alias("total_spent"),
        *map(build_score, rfm_inputs),
    )
