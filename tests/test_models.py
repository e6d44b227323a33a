"""Evaluate the models on held-out trips against simple baselines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from curbflow.jobs import models
from curbflow.models import anomalies
from curbflow.models.passenger_clusters import cluster_passengers
from curbflow.models.tariffs import fit_tariffs
from tests.support import (
    NAN,
    at,
    current_trips,
    diff_tables,
    collect_dicts,
    run_sql,
    sample_data_dir,
    to_pandas,
    trips_frame,
    write_tables,
)

TRAIN_TEST_CUTOFF = datetime.fromisoformat(models.TEST_FROM)
SCALES = ["sf0.001", "sf0.01", "sf0.1"]


def within(values: pd.Series, upper_bound: float) -> pd.Series:
    return (values > 0) & (values <= upper_bound)


def roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_tariffs_match_least_squares_fit(spark, any_data):
    trips = current_trips(any_data).fillna({"vehicle_type": "car"})
    trips = trips[
        within(trips.distance_km, 100)
        & within(trips.duration_min, 180)
        & within(trips.price, 300)
        & trips.surge_multiplier.between(1, 5)
    ]
    groups = {
        vehicle_type: rows
        for vehicle_type, rows in trips.groupby("vehicle_type")
        if len(rows) >= 30
    }
    fitted = {
        row.pop("vehicle_type"): row
        for row in collect_dicts(models.fare_model(spark, any_data))
    }
    assert fitted.keys() == groups.keys()
    for vehicle_type, rows in groups.items():
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows.distance_km, rows.duration_min]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design_matrix, rows.price / rows.surge_multiplier
        )
        expected = [len(rows), *coefficients, np.sqrt(rss / len(rows))]
        assert list(fitted[vehicle_type].values()) == pytest.approx(expected, rel=1e-8)


def test_tariff_is_null_for_rank_deficient_features(spark):
    def make_trip(vehicle_type: str, km: float, minutes: float) -> dict:
        measures = {"distance_km": km, "duration_min": minutes, "surge_multiplier": 1.0}
        return {"vehicle_type": vehicle_type, "price": 2 + km + minutes / 2, **measures}

    trips = [make_trip("in step", n / 10, n * 0.3) for n in range(1, 31)]
    trips += [make_trip("constant", 0.1, n) for n in range(1, 31)]
    trips += [make_trip("exact", n, n % 7 + 1) for n in range(1, 31)]
    trips += [make_trip("too few", n, n % 7 + 1) for n in range(1, 30)]
    fitted = {
        row.pop("vehicle_type"): row
        for row in collect_dicts(fit_tariffs(trips_frame(spark, trips)))
    }
    assert list(fitted.pop("exact").values()) == pytest.approx(
        [30, 2, 1, 0.5, 0], abs=1e-6
    )
    assert {
        vehicle_type: list(row.values()) for vehicle_type, row in fitted.items()
    } == {
        "in step": [30, None, None, None, None],
        "constant": [30, None, None, None, None],
    }


def duration_error_ratio(spark, data: str) -> float:
    trips = current_trips(data)
    trips = trips[within(trips.distance_km, 100) & within(trips.duration_min, 180)]
    training = trips[trips.start_time < TRAIN_TEST_CUTOFF]
    test = trips[trips.start_time >= TRAIN_TEST_CUTOFF]
    scored = test.merge(
        to_pandas(models.duration_model(spark, data)), on="trip_id", how="outer"
    )
    assert len(scored) == len(test) and (scored.actual_min == scored.duration_min).all()
    assert (np.isfinite(scored.predicted_min) & (scored.predicted_min > 0)).all()
    baseline = (
        scored.distance_km * training.duration_min.sum() / training.distance_km.sum()
    )
    return (scored.predicted_min - scored.actual_min).abs().mean() / (
        (baseline - scored.actual_min).abs().mean()
    )


@pytest.mark.parametrize("scale", SCALES)
def test_duration_model_beats_constant_pace_baseline(spark, scale):
    assert duration_error_ratio(spark, sample_data_dir(scale)) <= 0.8


def surge_area(spark, data: str) -> float:
    trips = current_trips(data)
    surge = trips.surge_multiplier
    test = trips[
        (trips.start_time >= TRAIN_TEST_CUTOFF) & np.isfinite(surge) & (surge >= 1)
    ]
    scored = test.merge(
        to_pandas(models.surge_classifier(spark, data)), on="trip_id", how="outer"
    )
    assert (
        len(scored) == len(test)
        and (scored.surged == (scored.surge_multiplier > 1)).all()
    )
    assert scored.probability.between(0, 1).all()
    return roc_auc(scored.surged, scored.probability)


@pytest.mark.parametrize(("scale", "least"), list(zip(SCALES, [0.55, 0.7, 0.7])))
def test_surge_classifier_meets_minimum_roc_auc(spark, scale, least):
    assert surge_area(spark, sample_data_dir(scale)) >= least


def destination_hit_ratio(spark, data: str) -> float:
    required_cols = [
        "passenger_id",
        "start_time",
        "start_location_id",
        "end_location_id",
    ]
    trips = current_trips(data).dropna(subset=required_cols)
    training = trips[trips.start_time < TRAIN_TEST_CUTOFF]
    test = trips[trips.start_time >= TRAIN_TEST_CUTOFF]
    predictions = to_pandas(models.destination_prediction(spark, data))
    assert sorted(predictions.trip_id) == sorted(test.trip_id)
    choices = predictions[["choice_1", "choice_2", "choice_3"]]
    assert (choices.nunique(axis=1) == 3).all()
    assert set(choices.to_numpy().flat) <= set(training.end_location_id)
    counts = training.value_counts(required_cols[2:]).reset_index()
    counts = counts.sort_values(["count", "end_location_id"], ascending=[False, True])
    baseline_hits = len(
        test.merge(counts.groupby("start_location_id").head(3), on=required_cols[2:])
    )
    return (
        choices.eq(predictions.actual_location_id, axis=0).any(axis=1).sum()
        / baseline_hits
    )


@pytest.mark.parametrize(("scale", "least"), list(zip(SCALES, [1.0, 1.3, 1.3])))
def test_destination_model_beats_per_origin_popularity_baseline(spark, scale, least):
    assert destination_hit_ratio(spark, sample_data_dir(scale)) >= least


def forecast_error_ratio(spark, data: str) -> float:
    location_ids = run_sql(data, "SELECT location_id FROM locations")[
        "location_id"
    ].to_pylist()
    trips = current_trips(data).rename(columns={"start_location_id": "location_id"})
    trips = trips[trips.location_id.isin(location_ids)].assign(
        hour=lambda t: t.start_time.dt.floor("h")
    )
    forecast = to_pandas(models.demand_forecast(spark, data))
    location_hours = pd.MultiIndex.from_frame(forecast[["location_id", "hour_start"]])
    assert set(location_hours) == {
        (i, TRAIN_TEST_CUTOFF + timedelta(hours=n))
        for i in location_ids
        for n in range(72)
    }
    assert location_hours.is_unique and (forecast.forecast_pickups >= 0).all()
    actual = trips.value_counts(["location_id", "hour"]).reindex(
        location_hours, fill_value=0
    )
    assert (actual.to_numpy() == forecast.actual_pickups).all()
    training = trips[
        trips.hour.between(
            TRAIN_TEST_CUTOFF - timedelta(hours=264),
            TRAIN_TEST_CUTOFF,
            inclusive="left",
        )
    ]
    baseline = forecast.location_id.map(
        training.location_id.value_counts() / 264
    ).fillna(0)
    return (forecast.forecast_pickups - forecast.actual_pickups).abs().mean() / (
        (baseline - forecast.actual_pickups).abs().mean()
    )


@pytest.mark.parametrize(("scale", "most"), list(zip(SCALES, [1.05, 1.05, 0.85])))
def test_forecast_error_relative_to_location_mean_baseline(spark, scale, most):
    assert forecast_error_ratio(spark, sample_data_dir(scale)) <= most


def test_predictions_are_complete_on_edge_case_trips(spark, small_pieces, awkward_data):
    for evaluate in (
        duration_error_ratio,
        surge_area,
        destination_hit_ratio,
        forecast_error_ratio,
    ):
        assert np.isfinite(evaluate(spark, awkward_data))


@pytest.mark.parametrize(
    ("job", "change", "outcome"),
    [
        (models.duration_model, "duration_min / 2 AS duration_min", "predicted_min"),
        (
            models.surge_classifier,
            "surge_multiplier + 1 AS surge_multiplier",
            "probability",
        ),
        (
            models.destination_prediction,
            "end_location_id // 2 AS end_location_id",
            "choice_1",
        ),
        (models.demand_forecast, "0 AS start_location_id", "forecast_pickups"),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, change, outcome):
    data = sample_data_dir("sf0.001")
    valid_trips_sql = "FROM trips WHERE duration_min <= 180 AND surge_multiplier >= 1"
    in_test_period = f"start_time >= DATE '{models.TEST_FROM}'"
    altered_test_sql = (
        f"SELECT * REPLACE ({change}) {valid_trips_sql} AND {in_test_period}"
    )
    altered_sql = (
        f"{valid_trips_sql} AND NOT {in_test_period} UNION ALL {altered_test_sql}"
    )
    locations = run_sql(data, "FROM locations").to_pylist()
    predictions = []
    for name, sql in {"original": valid_trips_sql, "altered": altered_sql}.items():
        input_dir = write_tables(
            tmp_path / name, trips=run_sql(data, sql).to_pylist(), locations=locations
        )
        result_df = job(spark, input_dir)
        predictions.append(result_df.select(result_df.columns[0], outcome))
    assert diff_tables(*predictions) == ""


def cluster_quality(spark, data: str) -> tuple[float, float]:
    """Return the nearest-centroid assignment rate and the within-cluster share of total variance."""
    trips = current_trips(data).dropna(subset="passenger_id")
    trips = trips[within(trips.distance_km, 1e300) & within(trips.price, 1e300)]
    features = trips.groupby("passenger_id").agg(
        trip_count=("price", "size"),
        avg_distance=("distance_km", "mean"),
        avg_price=("price", "mean"),
    )
    actual = (
        to_pandas(models.passenger_segments(spark, data))
        .set_index("passenger_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual[features.columns], features, rtol=1e-9)
    assert set(actual.segment) == set(range(5))
    log_features = np.log(features)
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(actual.segment).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), actual.segment]
    is_nearest = sq_distances.argmin(axis=1) == actual.segment
    return is_nearest.mean(), assigned_sq_distances.sum() / (points**2).to_numpy().sum()


@pytest.mark.parametrize("scale", SCALES)
def test_passenger_clusters_are_compact_and_converged(spark, scale):
    nearest_centroid_rate, variance_ratio = cluster_quality(
        spark, sample_data_dir(scale)
    )
    assert nearest_centroid_rate >= 0.97 and variance_ratio <= 0.45


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_passenger_profiles_get_one_cluster_each(spark, kinds):
    trips = [
        {"passenger_id": f"P{n}", "distance_km": 2.0, "price": 10.0 + (n % kinds) ** 3}
        for n in range(40)
    ]
    actual = collect_dicts(cluster_passengers(trips_frame(spark, trips)))
    assert len({(row["avg_price"], row["segment"]) for row in actual}) == kinds
    assert len({row["segment"] for row in actual}) == kinds


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(3)

    def make_trip(hour: int = 8, destination: int | None = None) -> dict:
        destination = destination or rng.choice([2, 3])
        km = destination * rng.uniform(0.95, 1.05)
        return {
            "start_time": at(f"{hour:02}:15"),
            "start_location_id": 1,
            "end_location_id": destination,
            "distance_km": km,
            "duration_min": km * rng.uniform(2.7, 3.3),
            "price": km * rng.uniform(1.9, 2.1),
            "surge_multiplier": 1.0,
        }

    injected = {
        "price": make_trip() | {"price": 90.0},
        "duration": make_trip() | {"duration_min": 70.0},
        "distance": make_trip()
        | {"distance_km": 30.0, "duration_min": 90.0, "price": 60.0},
        "route": make_trip()
        | {
            "end_location_id": 77,
            "distance_km": 2.9,
            "duration_min": 8.7,
            "price": 5.8,
        },
        "time": make_trip(hour=3),
    }
    trips = [make_trip() for _ in range(600)] + [
        row | {"trip_id": name} for name, row in injected.items()
    ]
    trips.append(make_trip() | {"trip_id": "unusable", "price": NAN})
    features_df = anomalies.extract_features(trips_frame(spark, trips))
    scores = to_pandas(
        anomalies.score(features_df, anomalies.fit_baselines(features_df))
    )
    assert len(scores) == len(trips) and np.isfinite(scores.score).all()
    top_anomalies = scores.nlargest(len(injected) + 1, "score")
    expected = {name: name for name in injected} | {"unusable": "price"}
    assert dict(zip(top_anomalies.trip_id, top_anomalies.main_reason)) == expected


def test_every_trip_gets_an_anomaly_score(spark, any_data):
    scores = to_pandas(models.trip_anomaly_scores(spark, any_data))
    assert sorted(scores.trip_id) == sorted(current_trips(any_data).trip_id)
    assert np.isfinite(scores.score).all() and (scores.score >= 0).all()
