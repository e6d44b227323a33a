"""Surge pricing probability, predicted from pickup location and time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, hour

from curbflow.functions.amounts import is_finite
from curbflow.functions.times import is_weekend
from curbflow.models.features import (
    FEATURES_COLUMN,
    UNLIMITED_ITERATIONS,
    quadratic_position_terms,
    with_features,
    with_location,
)
from curbflow.plans.trips import get_current_trips
from curbflow.session import materialize

_NUM_HASH_BUCKETS = 4096
# Ridge penalty strength, in trips. Shrinks the coefficients of locations and hours with few trips.
_PRIOR_TRIPS = 2.0
_CONTEXT_COLUMNS = ("start_location_id", "weekend", "hour")


def usable_trips(trips: DataFrame) -> DataFrame:
    """Return current trips with a start time and valid surge multiplier, plus a `surged` label."""
    surge = col("surge_multiplier")
    return (
        get_current_trips(trips, "start_time", "start_location_id", "surge_multiplier")
        .filter(col("start_time").isNotNull() & is_finite(surge) & (surge >= 1))
        .select(
            "trip_id", "start_time", "start_location_id", (surge > 1).alias("surged")
        )
    )


def train(trips: DataFrame, locations: DataFrame) -> LogisticRegressionModel:
    """Fit on pre-aggregated trip counts, so the cost of an iteration doesn't grow with the data."""
    counts = materialize(
        _with_time_features(trips)
        .groupBy(*_CONTEXT_COLUMNS, col("surged").cast("int").alias("label"))
        .count()
    )
    (total,) = counts.agg(F.sum("count")).first()
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=_PRIOR_TRIPS / (total or 1),
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    return regression.fit(
        _encode_features(counts, locations).select(FEATURES_COLUMN, "label", "count")
    )


def predict(
    model: LogisticRegressionModel, trips: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return `trips` with the predicted `probability` of surge pricing."""
    scored = model.transform(_encode_features(_with_time_features(trips), locations))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_time_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"weekend": is_weekend("start_time"), "hour": hour("start_time")}
    )


def _encode_features(df: DataFrame, locations: DataFrame) -> DataFrame:
    categorical_features = {
        "hour": col("hour"),
        "hour_of_week": concat_ws("/", "weekend", "hour"),
        "location": col("start_location_id"),
        "district": col("start_district"),
    }
    enriched = with_location(df, locations, "start")
    return with_features(
        enriched,
        quadratic_position_terms("start"),
        categorical_features,
        _NUM_HASH_BUCKETS,
    )
