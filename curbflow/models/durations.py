"""Trip duration prediction from features available at pickup time.

Traffic has a multiplicative effect on duration, so the model is linear in log pace (minutes per
km). The log transform also keeps occasional very slow trips from biasing predictions upwards.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, hour, least, lit, log

from curbflow.functions.times import is_weekend
from curbflow.models.features import (
    FEATURES_COLUMN,
    quadratic_position_terms,
    with_features,
    with_location,
)
from curbflow.plans.trips import PLAUSIBLE_RANGES, get_current_trips, is_plausible
from curbflow.schemas import DEFAULT_VEHICLE, ROUTE_KEYS

_NUM_HASH_BUCKETS = 256
_MIN_DURATION_MINUTES = 0.1


def usable_trips(trips: DataFrame) -> DataFrame:
    df = get_current_trips(
        trips, "start_time", *ROUTE_KEYS, "vehicle_type", "distance_km", "duration_min"
    )
    return df.filter(
        col("start_time").isNotNull() & is_plausible("distance_km", "duration_min")
    )


def train(trips: DataFrame, locations: DataFrame) -> LinearRegressionModel:
    log_pace = log(col("duration_min") / col("distance_km"))
    regression = LinearRegression(
        labelCol="log_pace", solver="normal", regParam=1e-4, standardization=False
    )
    train_df = _encode_features(trips, locations).select(
        FEATURES_COLUMN, log_pace.alias("log_pace")
    )
    return regression.fit(train_df)


def predict(
    model: LinearRegressionModel, trips: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return `trips` with the predicted duration in `predicted_min`."""
    minutes = exp("prediction") * col("distance_km")
    max_minutes = float(PLAUSIBLE_RANGES["duration_min"][1])
    clamped_minutes = least(
        greatest(minutes, lit(_MIN_DURATION_MINUTES)), lit(max_minutes)
    )
    scored = model.transform(_encode_features(trips, locations))
    return scored.select(*trips.columns, clamped_minutes.alias("predicted_min"))


def _encode_features(trips: DataFrame, locations: DataFrame) -> DataFrame:
    enriched = with_location(with_location(trips, locations, "start"), locations, "end")
    log_distance = log("distance_km")
    numeric_features = {
        "size": log_distance,
        "size_squared": log_distance * log_distance,
        "size_cubed": log_distance * log_distance * log_distance / 4,
        "weekend": is_weekend("start_time"),
        **quadratic_position_terms("start"),
        **quadratic_position_terms("end"),
    }
    categorical_features = {
        "hour": hour("start_time"),
        "vehicle": coalesce("vehicle_type", lit(DEFAULT_VEHICLE)),
    }
    return with_features(
        enriched, numeric_features, categorical_features, _NUM_HASH_BUCKETS
    )
