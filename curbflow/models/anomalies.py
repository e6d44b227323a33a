"""Anomaly scores for trips, relative to baselines fitted on comparable trips.

Five features are scored: distance given the route, pace given the distance bucket and hour, fare
given the distance bucket and vehicle, and the rarity of the destination and of the hour given the
origin. Each yields a surprisal (negative log-likelihood in excess of the baseline), and a trip's
score is their sum. Numeric baselines use quartiles, which makes them robust to outliers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
)

from curbflow.functions.amounts import finite
from curbflow.operators.frames import join_on
from curbflow.operators.skew import skew_join
from curbflow.plans.trips import get_current_trips
from curbflow.schemas import DEFAULT_VEHICLE, ROUTE_KEYS
from curbflow.session import run_concurrently, materialize

# Maps each feature column to the grouping keys that define comparable trips.
_NUMERIC_ASPECTS = {
    "distance": ROUTE_KEYS,
    "duration": ("length", "hour"),
    "price": ("length", "vehicle"),
}
_CATEGORICAL_ASPECTS = {"route": "end_location_id", "time": "hour"}

# Shrinkage: a group's baseline gets weight n / (n + prior), and the global baseline the rest.
_PRIOR_TRIPS = 2.0
# Surprisal uses Student's t-distribution so that one extreme value doesn't dominate the score.
_DEGREES_OF_FREEDOM = 5.0
_IQR_PER_SIGMA = 1.349
_MIN_SIGMA = 0.05
# Surprisal for a null, non-finite or non-positive value: a probability of about 1 in 400.
_INVALID_VALUE_SURPRISAL = 6.0


@dataclass(frozen=True)
class Baselines:
    """One small baseline table per feature, keyed by that feature's grouping columns."""

    tables: dict[str, DataFrame]


def extract_features(trips: DataFrame) -> DataFrame:
    """Return current trips with the features and grouping keys used for anomaly scoring."""
    measures = ("distance_km", "duration_min", "price", "surge_multiplier")
    df = get_current_trips(trips, "start_time", *ROUTE_KEYS, "vehicle_type", *measures)
    log_distance, log_duration, log_price, log_surge = (
        log(finite(name)) for name in measures
    )
    return df.select(
        "trip_id",
        *ROUTE_KEYS,
        hour("start_time").alias("hour"),
        coalesce("vehicle_type", lit(DEFAULT_VEHICLE)).alias("vehicle"),
        floor(log_distance * 4).alias("length"),
        log_distance.alias("distance"),
        (log_duration - log_distance).alias("duration"),
        (log_price - coalesce(log_surge, lit(0.0)) - log_distance).alias("price"),
    )


def fit_baselines(described: DataFrame) -> Baselines:
    fit_tasks = {
        **{
            name: partial(_fit_numeric_baseline, described, name)
            for name in _NUMERIC_ASPECTS
        },
        **{
            name: partial(_fit_categorical_baseline, described, name)
            for name in _CATEGORICAL_ASPECTS
        },
    }
    return Baselines(
        dict(
            zip(
                fit_tasks, run_concurrently(described.sparkSession, *fit_tasks.values())
            )
        )
    )


def score(described: DataFrame, baselines: Baselines) -> DataFrame:
    """Return each trip's `score`, its top contributing feature and the per-feature surprisals."""
    df, surprisals = described, {}
    for name, group_keys in _NUMERIC_ASPECTS.items():
        df = skew_join(df, baselines.tables[name], group_keys, "left")
        z_score = (col(name) - col(f"{name}_centre")) / col(f"{name}_sigma")
        surprisal = (
            (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_score**2 / _DEGREES_OF_FREEDOM)
        )
        surprisals[name] = coalesce(surprisal, lit(_INVALID_VALUE_SURPRISAL))
    for name, category_column in _CATEGORICAL_ASPECTS.items():
        df = skew_join(
            df, baselines.tables[name], ["start_location_id", category_column], "left"
        )
        surprisals[name] = coalesce(f"{name}_rarity", lit(_INVALID_VALUE_SURPRISAL))
    df = df.select(
        "trip_id", *(value.alias(f"{n}_surprise") for n, value in surprisals.items())
    )
    terms = {name: col(f"{name}_surprise") for name in surprisals}
    named_terms = (
        struct(term.alias("part"), lit(name).alias("name"))
        for name, term in terms.items()
    )
    return df.select(
        "trip_id",
        sum(terms.values(), lit(0.0)).alias("score"),
        greatest(*named_terms)["name"].alias("main_reason"),
        *terms.values(),
    )


def _fit_numeric_baseline(described: DataFrame, name: str) -> DataFrame:
    """Estimate a feature's median and sigma per group, shrunk towards the global estimates."""
    group_keys = _NUMERIC_ASPECTS[name]
    quartiles = percentile_approx(name, [0.25, 0.5, 0.75], 1000)
    q1, median, q3 = (get(quartiles, index) for index in range(3))
    sigma = (q3 - q1) / _IQR_PER_SIGMA
    global_stats = described.agg(
        coalesce(median, lit(0.0)), coalesce(sigma, lit(0.0))
    ).first()
    # A trip is compared with its peers, so a single-trip group falls back to the global baseline.
    peer_count = greatest(count(name) - 1, lit(0))
    weight = peer_count / (peer_count + _PRIOR_TRIPS)
    centre = weight * median + (1 - weight) * global_stats[0]
    scale = greatest(weight * sigma + (1 - weight) * global_stats[1], lit(_MIN_SIGMA))
    aggregates = centre.alias(f"{name}_centre"), scale.alias(f"{name}_sigma")
    return materialize(described.groupBy(*group_keys).agg(*aggregates))


def _fit_categorical_baseline(described: DataFrame, name: str) -> DataFrame:
    """Compute each category's surprisal per origin, in excess of that origin's mean surprisal."""
    keys = ["start_location_id", _CATEGORICAL_ASPECTS[name]]
    counts = described.groupBy(*keys).count()
    log_count = log("count")
    origin_means = counts.groupBy(keys[0]).agg(
        (F.sum(col("count") * log_count) / F.sum("count")).alias("typical")
    )
    rarity = greatest(col("typical") - log_count, lit(0.0)).alias(f"{name}_rarity")
    return materialize(
        join_on(counts, origin_means, keys[:1], "inner").select(*keys, rarity)
    )
