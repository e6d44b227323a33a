"""Passenger segmentation by trip count, average distance and average price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from curbflow.functions.amounts import is_finite
from curbflow.models.features import FEATURES_COLUMN, UNLIMITED_ITERATIONS
from curbflow.plans.trips import get_current_trips
from curbflow.session import materialize

_FEATURE_COLUMNS = ("trip_count", "avg_distance", "avg_price")
# A standard deviation this small is floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def cluster_passengers(trips: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each passenger's features and `segment`, from k-means on standardised log features."""
    df = get_current_trips(trips, "passenger_id", "distance_km", "price")
    for name in ("distance_km", "price"):
        df = df.filter(is_finite(name) & (col(name) > 0))
    passengers = materialize(
        df.filter(col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            count("*").alias("trip_count"),
            avg("distance_km").alias("avg_distance"),
            avg("price").alias("avg_price"),
        )
    )
    log_features = [log(name) for name in _FEATURE_COLUMNS]
    moments = passengers.agg(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if moments[0][0] is None:
        return passengers.withColumn("segment", lit(0))
    z_scores = [
        (x - mean) / stddev if stddev > _CONSTANT_FEATURE_TOLERANCE else lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = passengers.withColumn(
        FEATURES_COLUMN, array_to_vector(array(*z_scores))
    )
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        initSteps=3,
        maxIter=UNLIMITED_ITERATIONS,
        tol=0.01,
        seed=7,
    )
    return k_means.fit(features_df).transform(features_df).drop(FEATURES_COLUMN)
