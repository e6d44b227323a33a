"""Jobs that train models on trip data. Prediction jobs score trips from `test_from` onward."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbflow.functions.times import read_moment
from curbflow.models import anomalies, destinations, durations, surge
from curbflow.models.features import split_by_time
from curbflow.models.forecast import forecast_pickups
from curbflow.models.passenger_clusters import cluster_passengers
from curbflow.models.tariffs import fit_tariffs
from curbflow.operators.frames import empty_frame
from curbflow.schemas import DOUBLE, TEXT, struct_of
from curbflow.session import materialize, resolve_output_dir
from curbflow.sources.files import FileSystem
from curbflow.sources.tables import read_table

TEST_FROM = "2025-03-14"


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle type's base fare and its rates per kilometre and per minute."""
    return fit_tariffs(read_table(spark, data_dir, "trips"))


def duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Train and save a trip duration model, then score the test set."""
    locations = read_table(spark, data_dir, "locations")
    trips = materialize(durations.usable_trips(read_table(spark, data_dir, "trips")))
    if trips.isEmpty():
        return empty_frame(
            spark, struct_of(trip_id=TEXT, actual_min=DOUBLE, predicted_min=DOUBLE)
        )
    training, test = split_by_time(trips, read_moment(test_from))
    path = f"{resolve_output_dir(spark, output_dir)}/duration-model"
    with FileSystem(spark).next_generation(path) as staging_path:
        durations.train(training, locations).save(staging_path)
    predictions = durations.predict(
        LinearRegressionModel.load(FileSystem(spark).newest(path)), test, locations
    )
    return predictions.select(
        "trip_id", col("duration_min").alias("actual_min"), "predicted_min"
    )


def surge_classifier(
    spark: SparkSession, data_dir: str, *, test_from: str = TEST_FROM
) -> DataFrame:
    """Train a classifier on location and time, and predict surge probability for the test set."""
    locations = read_table(spark, data_dir, "locations")
    trips = materialize(surge.usable_trips(read_table(spark, data_dir, "trips")))
    if trips.isEmpty():
        return trips.select("trip_id", "surged", lit(0.0).alias("probability"))
    training, test = split_by_time(trips, read_moment(test_from))
    predictions = surge.predict(surge.train(training, locations), test, locations)
    return predictions.select("trip_id", "surged", "probability")


def destination_prediction(
    spark: SparkSession, data_dir: str, *, test_from: str = TEST_FROM
) -> DataFrame:
    """Predict the top three destinations at pickup from passenger and origin trip history."""
    trips = materialize(
        destinations.select_usable_trips(read_table(spark, data_dir, "trips"))
    )
    training, test = split_by_time(trips, read_moment(test_from))
    pickups = test.withColumnRenamed("place", "actual_location_id")
    return destinations.suggest_destinations(training, pickups).drop(
        "passenger_id", "start_time", "origin"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = TEST_FROM,
    training_hours: int = 264,
    horizon_hours: int = 72,
) -> DataFrame:
    """Forecast hourly pickups per location over `horizon_hours` (three days by default)."""
    trips, locations = (
        read_table(spark, data_dir, name) for name in ("trips", "locations")
    )
    return forecast_pickups(
        trips, locations, read_moment(test_from), training_hours, horizon_hours
    )


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into five segments by trip frequency, distance and price."""
    return cluster_passengers(read_table(spark, data_dir, "trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score from its route, time, distance, duration and price."""
    features = materialize(
        anomalies.extract_features(read_table(spark, data_dir, "trips"))
    )
    return anomalies.score(features, anomalies.fit_baselines(features))
