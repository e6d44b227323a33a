"""Shared model helpers: time-based train/test splitting and feature engineering."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from curbflow.functions.amounts import finite

FEATURES_COLUMN = "features"

# Pass as `maxIter` so that only the solver's convergence tolerance decides when to stop.
UNLIMITED_ITERATIONS = 2**31 - 1

# Scale factor that keeps coordinates and their squares on the order of 1 within a city.
_CITY_RADIUS_KM = 10.0


def split_by_time(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split trips by start time into a training set (before `cutoff`) and a test set."""
    return trips.filter(col("start_time") < cutoff), trips.filter(
        col("start_time") >= cutoff
    )


def with_location(trips: DataFrame, locations: DataFrame, side: str) -> DataFrame:
    """Add the district and coordinates of a trip's 'start' or 'end'; null where unknown."""
    lookup = locations.select("location_id", "district", finite("x_km"), finite("y_km"))
    lookup = lookup.toDF("_place", f"{side}_district", f"{side}_x", f"{side}_y")
    return trips.join(lookup, col(f"{side}_location_id") == col("_place"), "left").drop(
        "_place"
    )


def quadratic_position_terms(side: str) -> dict[str, Column]:
    """Return terms that let a linear model fit a paraboloid centred anywhere in the city."""
    x, y = (
        coalesce(col(f"{side}_{axis}") / _CITY_RADIUS_KM, lit(0.0)) for axis in "xy"
    )
    x, y = (greatest(least(value, lit(10.0)), lit(-10.0)) for value in (x, y))
    return {f"{side}_east": x, f"{side}_north": y, f"{side}_square": x * x + y * y}


def with_features(
    df: DataFrame,
    numeric: Mapping[str, Column],
    categorical: Mapping[str, Column],
    num_buckets: int,
) -> DataFrame:
    """Add the `FEATURES_COLUMN` vector. Categorical features are hashed to handle unseen values."""
    numeric_columns = {
        f"_{name}": value.cast("double") for name, value in numeric.items()
    }
    categorical_columns = {
        f"_{name}": value.cast("string") for name, value in categorical.items()
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        outputCol="_hashed",
        numFeatures=num_buckets,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "_hashed"], outputCol=FEATURES_COLUMN
    )
    encoded = assembler.transform(
        hasher.transform(df.withColumns(numeric_columns | categorical_columns))
    )
    return encoded.drop(*numeric_columns, *categorical_columns, "_hashed")
