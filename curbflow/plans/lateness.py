"""Measure the impact of late-arriving data on the streaming metrics and recompute affected windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from curbflow.functions.amounts import Amount, total
from curbflow.functions.times import (
    LATENESS,
    SECOND,
    WINDOW,
    micros_between,
    window_start_micros,
)
from curbflow.operators.frames import expand_range, union_all
from curbflow.operators.ordered import OrderedScan, max_before
from curbflow.operators.skew import skew_join
from curbflow.plans.metrics import METRIC_INPUTS, compute_window_metrics
from curbflow.plans.trips import ARRIVAL_ORDER
from curbflow.schemas import MetricTable
from curbflow.session import materialize

CANDIDATE_DELAYS_SECONDS = (0, 30, 60, 300, 900, 3600, 21600)


def find_watermark_drops(trips: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Return the rows a stream would drop if its watermark advanced after every row."""
    dropped = _with_window_lateness(trips, "trip_id", "price").filter(
        col("overrun") >= lateness
    )
    missed_by = col("overrun") - lateness
    return dropped.select(
        "offset_id",
        "trip_id",
        "price",
        timestamp_micros("window").alias("window_start"),
        timestamp_micros(col("window") + WINDOW + missed_by).alias("watermark"),
        floor(missed_by / 1000).alias("missed_by_ms"),
    )


def compute_drops_per_delay(
    trips: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Compute dropped rows, dropped revenue and affected windows for each watermark delay."""
    drop_aggs = []
    for delay in delays_seconds:
        is_dropped = col("overrun") >= delay * SECOND
        drop_aggs.append(count_if(is_dropped).alias(f"rows_{delay}"))
        drop_aggs.append(
            Amount.of(when(is_dropped, col("price"))).sum().as_column(f"lost_{delay}")
        )
    with_lateness = _with_window_lateness(trips, "price")
    per_window = with_lateness.groupBy("window").agg(
        count("*").alias("rows"), *drop_aggs
    )
    reports = []
    for delay in delays_seconds:
        dropped_rows = coalesce(F.sum(f"rows_{delay}"), lit(0))
        dropped_revenue = Amount.stored(f"lost_{delay}").sum().number()
        reports.append(
            struct(
                lit(delay).alias("delay_seconds"),
                dropped_rows.alias("dropped_rows"),
                (dropped_rows / F.sum("rows")).alias("dropped_share"),
                count_if(col(f"rows_{delay}") > 0).alias("affected_windows"),
                dropped_revenue.alias("dropped_revenue"),
            )
        )
    return per_window.agg(array(*reports).alias("reports")).select(inline("reports"))


def find_clock_skewed_trips(trips: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Find future-dated rows and count the on-time rows each one caused the stream to drop.

    A row is future-dated if its start time is after its arrival time, and on time if it arrived
    before its window closed in wall-clock time.
    """
    deliveries = trips.filter(col("start_time").isNotNull()).select(
        *ARRIVAL_ORDER, "start_time", "trip_id", "driver_id", "price"
    )
    # Break start time ties by earliest arrival, since that row advanced the watermark.
    watermark_candidate = struct(
        "start_time",
        (-unix_micros("arrived_at")).alias("earliness"),
        bitwise_not("offset_id").alias("precedence"),
        "offset_id",
        "trip_id",
        "driver_id",
        (micros_between("arrived_at", "start_time") / SECOND).alias("lead_seconds"),
    )
    is_dropped = (
        unix_micros("newest.start_time")
        >= window_start_micros("start_time") + WINDOW + lateness
    )
    return (
        OrderedScan.of(deliveries, [], ARRIVAL_ORDER)
        .add(newest=max_before(watermark_candidate))
        .rows()
        .filter(is_dropped & ~is_late_arrival(lateness))
        .groupBy(
            "newest.offset_id",
            "newest.trip_id",
            "newest.driver_id",
            "newest.lead_seconds",
        )
        .agg(count("*").alias("dropped_rows"), total("price").alias("dropped_revenue"))
    )


def is_late_arrival(lateness: int = LATENESS) -> Column:
    """Return whether a row arrived after its window closed in wall-clock time."""
    return (
        unix_micros("arrived_at")
        >= window_start_micros("start_time") + WINDOW + lateness
    )


def recompute_late_windows(
    trips: DataFrame, table: MetricTable, lateness: int = LATENESS
) -> DataFrame:
    """Recompute metrics for only the keys and windows that contain a late row.

    `old_trip_count` is the number of rows in each group that arrived on time.
    """
    group_keys = [*table.keys, "_window"]
    windowed = trips.withColumn("_window", window_start_micros("start_time")).dropna(
        subset="start_time"
    )
    windowed = windowed.select(*group_keys, "arrived_at", *METRIC_INPUTS)
    late_groups = materialize(
        windowed.filter(is_late_arrival(lateness)).select(*group_keys).distinct()
    )
    affected = skew_join(windowed, late_groups, group_keys, "semi")
    return compute_window_metrics(
        affected, table, old_trip_count=count_if(~is_late_arrival(lateness))
    )


def compute_feed_health(trips: DataFrame) -> DataFrame:
    """Compare arrival and start counts per window while the feed ran, including empty windows."""
    arrival = window_start_micros("arrived_at")
    start = window_start_micros("start_time")
    pair_stats = materialize(
        trips.groupBy(arrival.alias("arrival"), start.alias("start")).agg(
            count("*").alias("rows"),
            F.max(micros_between("start_time", "arrived_at")).alias("lag"),
        )
    )
    arrival_bounds = pair_stats.agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last")
    )
    window_spine = expand_range(
        arrival_bounds, "window", col("first"), col("last"), WINDOW
    )
    row_count = col("rows")
    parts = [
        window_spine.select("window", lit(True).alias("running")),
        pair_stats.select(
            col("start").alias("window"), row_count.alias("started_rows")
        ),
        pair_stats.select(
            col("arrival").alias("window"),
            row_count.alias("arrived_rows"),
            when(col("start") != col("arrival"), row_count).alias("shifted_rows"),
            "lag",
        ),
    ]
    count_columns = ("arrived_rows", "started_rows", "shifted_rows")
    windows = (
        union_all(parts)
        .groupBy("window")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
            (F.max("lag") / SECOND).alias("max_lag_seconds"),
            F.max("running").alias("running"),
        )
        .filter("running")
    )
    active_window = when(col("arrived_rows") > 0, col("window"))
    scanned = (
        OrderedScan.of(windows, [], ["window"])
        .add(last_heard=max_before(active_window))
        .rows()
    )
    idle_micros = col("window") - coalesce(active_window, "last_heard")
    return scanned.select(
        timestamp_micros("window").alias("window_start"),
        *count_columns,
        "max_lag_seconds",
        (idle_micros / WINDOW).cast("long").alias("silent_windows"),
    )


def _with_window_lateness(trips: DataFrame, *columns: str) -> DataFrame:
    """Add `window` and `overrun`, the max start time of earlier arrivals minus the window end."""
    with_start_time = trips.filter(col("start_time").isNotNull())
    deliveries = with_start_time.select(*ARRIVAL_ORDER, "start_time", *columns)
    scan = OrderedScan.of(deliveries, [], ARRIVAL_ORDER).add(
        newest=max_before("start_time")
    )
    window_start = window_start_micros("start_time")
    overrun = unix_micros("newest") - window_start - WINDOW
    return scan.rows().withColumns({"window": window_start, "overrun": overrun})
