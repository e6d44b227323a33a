"""Hourly pickup forecasts per location.

The forecast is the location's mean hourly pickups times a citywide seasonal factor for that hour
of a weekday or weekend day, times a location-specific correction. The correction is shrunk
towards 1, so it only has an effect where there are enough trips to support it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    hour,
    lit,
    timestamp_micros,
)

from curbflow.functions.times import HOUR, SECOND, is_weekend
from curbflow.operators.frames import expand_range
from curbflow.plans.demand import count_pickups
from curbflow.session import materialize

# Pseudo-counts, in pickups, used to smooth each estimate.
_SEASONALITY_PRIOR = 10.0
_CORRECTION_PRIOR = 50.0
_TIME_SLOT_KEYS = ("weekend", "hour")


def forecast_pickups(
    trips: DataFrame,
    locations: DataFrame,
    start: datetime,
    training_hours: int,
    horizon_hours: int,
) -> DataFrame:
    """Return forecast and actual pickups from `start`, fitted on the preceding `training_hours`."""
    cutoff = int(start.timestamp()) * SECOND
    train_start = cutoff - training_hours * HOUR
    forecast_end = cutoff + (horizon_hours - 1) * HOUR
    period = col("period")
    counts = materialize(
        count_pickups(trips, HOUR).join(locations, "location_id", "semi")
    )
    train_df = counts.filter((period >= train_start) & (period < cutoff)).withColumns(
        _time_slot_columns(period)
    )
    (total,) = train_df.agg(F.sum("pickups")).first()

    calendar = trips.sparkSession.range(train_start, cutoff, HOUR, 1).withColumns(
        _time_slot_columns(col("id"))
    )
    uniform_count = col("hours") * (total or 0) / training_hours
    seasonality = (
        calendar.groupBy(*_TIME_SLOT_KEYS)
        .agg(count("*").alias("hours"))
        .join(
            train_df.groupBy(*_TIME_SLOT_KEYS).agg(F.sum("pickups").alias("in_slot")),
            list(_TIME_SLOT_KEYS),
            "left",
        )
        .select(
            *_TIME_SLOT_KEYS,
            "hours",
            _smoothed_ratio("in_slot", uniform_count, _SEASONALITY_PRIOR).alias(
                "rhythm"
            ),
        )
    )
    levels = train_df.groupBy("location_id").agg(
        (F.sum("pickups") / training_hours).alias("level")
    )
    slot_counts = train_df.groupBy("location_id", *_TIME_SLOT_KEYS).agg(
        F.sum("pickups").alias("seen")
    )

    location_ids = locations.select("location_id").repartition("location_id")
    baseline = coalesce("level", lit(0.0)) * coalesce("rhythm", lit(1.0))
    forecast = baseline * _smoothed_ratio(
        "seen", baseline * coalesce("hours", lit(0)), _CORRECTION_PRIOR
    )
    return (
        expand_range(location_ids, "period", lit(cutoff), lit(forecast_end), HOUR)
        .withColumns(_time_slot_columns(period))
        .join(broadcast(seasonality), list(_TIME_SLOT_KEYS), "left")
        .join(levels, "location_id", "left")
        .join(slot_counts, ["location_id", *_TIME_SLOT_KEYS], "left")
        .join(counts.filter(period >= cutoff), ["location_id", "period"], "left")
        .select(
            "location_id",
            timestamp_micros(period).alias("hour_start"),
            coalesce("pickups", lit(0)).alias("actual_pickups"),
            forecast.alias("forecast_pickups"),
        )
    )


def _time_slot_columns(epoch_micros: Column) -> dict[str, Column]:
    timestamp = timestamp_micros(epoch_micros)
    return {"weekend": is_weekend(timestamp), "hour": hour(timestamp)}


def _smoothed_ratio(observed: str, expected: Column, prior: float) -> Column:
    """Return the ratio of observed to expected counts, shrunk towards 1."""
    return (coalesce(observed, lit(0)) + prior) / (expected + prior)
