"""Transformations of the typed trip stream, for `StreamJob` to write in append mode."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    rint,
    session_window,
    window,
)

from curbflow import schemas
from curbflow.functions.amounts import (
    MILLION,
    Amount,
    millionths,
    rounded_mean,
    rounded_total,
    total,
)
from curbflow.functions.times import HOUR, MINUTE, format_duration
from curbflow.operators.frames import all_present
from curbflow.operators.skew import fits_broadcast, salt_join_sides
from curbflow.plans.metrics import window_bounds
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import materialize
from curbflow.streaming.runtime import StreamSettings

_SALTS_PER_ROUTE = 64


def without_redeliveries(trips: DataFrame, settings: StreamSettings) -> DataFrame:
    """Deduplicate trip records, emitting each on first arrival. Revisions count as distinct.

    The start time is part of the deduplication key, so the watermark evicts old state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    # The state store compares bytes, and NaN and zero have multiple binary representations.
    normalized_doubles = {
        f.name: nanvl(col(f.name) + 0.0, lit(float("nan")))
        for f in schemas.TRIP_WITH_VEHICLE_SCHEMA
        if f.dataType == schemas.DOUBLE
    }
    records = trips.filter(col("start_time").isNotNull()).select(
        *schemas.TRIP_WITH_VEHICLE_SCHEMA.names
    )
    # Streaming deduplication has no map-side step, so a burst of duplicates would overload one task.
    pre_deduped = records.mapInArrow(deduplicate_batches, records.schema)
    deduped = settings.watermarked(
        pre_deduped.withColumns(normalized_doubles)
    ).dropDuplicates()
    return settings.restored(deduped, "start_time")


def sliding_demand(
    trips: DataFrame, settings: StreamSettings, span: int = 15 * MINUTE
) -> DataFrame:
    """Aggregate trip count, mean surge and revenue per origin over sliding windows.

    Windows have length `span` and slide by `settings.window`.
    """
    sliding_window = window(
        "start_time", format_duration(span), format_duration(settings.window)
    )
    return (
        settings.watermarked(trips)
        .groupBy("start_location_id", sliding_window)
        .agg(
            count("*").alias("trip_count"),
            rounded_mean("surge_multiplier").alias("avg_surge"),
            rounded_total("price").alias("total_revenue"),
        )
        .select(
            "start_location_id",
            "trip_count",
            "avg_surge",
            "total_revenue",
            *window_bounds(),
        )
        .transform(settings.restored, "window_start", "window_end")
    )


def hourly_rollup(trips: DataFrame, settings: StreamSettings) -> DataFrame:
    """Roll up finalized route windows into hourly totals per origin within a single query."""
    route_windows = (
        settings.watermarked(trips)
        .groupBy(*ROUTE_KEYS, window("start_time", format_duration(settings.window)))
        .agg(
            count("*").alias("trips"), rint(rounded_total("price") * 100).alias("cents")
        )
    )
    measures = {
        "route_windows": count("*"),
        "trip_count": F.sum("trips"),
        "total_revenue": coalesce(F.sum("cents") / 100, lit(0.0)),
        "peak_route_trips": F.max("trips"),
    }
    return (
        route_windows.groupBy(
            "start_location_id", window("window", format_duration(HOUR))
        )
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .select("start_location_id", col("window.start").alias("hour_start"), *measures)
        .transform(settings.restored, "hour_start")
    )


def passenger_journeys(
    trips: DataFrame, settings: StreamSettings, longest_gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each passenger's trips by start time, with `longest_gap` as the session gap."""
    return (
        settings.watermarked(trips.filter(all_present("passenger_id", "start_time")))
        .groupBy(
            "passenger_id", session_window("start_time", format_duration(longest_gap))
        )
        .agg(count("*").alias("trip_count"), total("price").alias("total_spent"))
        .select(
            "passenger_id",
            col("session_window.start").alias("journey_start"),
            col("session_window.end").alias("journey_end"),
            "trip_count",
            "total_spent",
        )
        .transform(settings.restored, "journey_start", "journey_end")
    )


def surge_episodes(
    trips: DataFrame, settings: StreamSettings, level: float = 1.5, min_windows: int = 2
) -> DataFrame:
    """Find runs of consecutive windows in which a location's mean surge is at least `level`.

    Adjacent surge windows merge into one session, which ends when the next window closes
    without extending it. Spark keeps open sessions in state across batches and restarts.
    """
    window_duration = format_duration(settings.window)
    with_surge = trips.withColumn("surge", millionths("surge_multiplier"))
    surge_windows = (
        settings.watermarked(
            with_surge.filter(all_present("start_time", "start_location_id", "surge"))
        )
        .groupBy("start_location_id", window("start_time", window_duration))
        .agg(
            count("*").alias("trips"),
            F.sum("surge").alias("sum"),
            F.max("surge").alias("peak"),
        )
        .filter(col("sum") >= col("trips") * round(level * MILLION))
        .select("*", *window_bounds())
    )
    return (
        surge_windows.groupBy(
            "start_location_id", session_window("window", window_duration)
        )
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.sum("trips").alias("trip_count"),
            (F.max("peak") / MILLION).alias("peak_surge"),
            count("*").alias("windows"),
        )
        .filter(col("windows") >= min_windows)
        .drop("session_window", "windows")
        .transform(settings.restored, "episode_start", "episode_end")
    )


def overcharges(trips: DataFrame, history: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return streaming trips priced above `factor` times their route's historical mean price."""
    # Materialize once to avoid rescanning the history in every micro-batch.
    route_stats = materialize(
        history.filter(all_present(*ROUTE_KEYS) & (millionths("price") > 0))
        .groupBy(*ROUTE_KEYS)
        .agg(
            Amount.of("price").sum().millionths().alias("paid"),
            count("*").alias("history_trips"),
        )
    )
    trips = trips.select("offset_id", "trip_id", "driver_id", "price", *ROUTE_KEYS)
    if fits_broadcast(route_stats):
        joined = trips.join(broadcast(route_stats), list(ROUTE_KEYS))
    else:
        trips, route_stats = salt_join_sides(
            trips, route_stats, lit(_SALTS_PER_ROUTE), "_salt"
        )
        joined = trips.join(route_stats.hint("merge"), [*ROUTE_KEYS, "_salt"])
    scaled_price = millionths("price") * col("history_trips")
    return joined.filter(scaled_price > factor * col("paid")).select(
        "offset_id",
        "trip_id",
        "driver_id",
        "price",
        (col("paid") / (col("history_trips") * MILLION)).alias("usual_price"),
        "history_trips",
        (scaled_price / col("paid")).alias("ratio"),
    )
