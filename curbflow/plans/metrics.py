"""Five-minute metrics per driver, passenger and route, for both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curbflow.functions.amounts import Amount, finite, sum_columns, with_small_parts
from curbflow.functions.times import WINDOW, format_duration
from curbflow.operators.frames import union_all
from curbflow.schemas import METRIC_TABLES, MetricTable

# Trip columns required to compute the metrics, in addition to a table's keys.
METRIC_INPUTS = ("start_time", "duration_min", "distance_km", "price")
METRIC_KEYS = tuple(key for table in METRIC_TABLES for key in table.keys)

_MEAN_SOURCE_COLUMNS = {"avg_duration": "duration_min", "avg_distance": "distance_km"}
_TOTAL_SOURCE_COLUMNS = {
    "total_distance": "distance_km",
    "total_revenue": "price",
    "total_spent": "price",
}


def window_bounds() -> list[Column]:
    """Extract `window_start` and `window_end` from an aggregation's `window` column."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def get_source_columns(table: MetricTable) -> list[str]:
    """Return the trip columns that a table averages or sums."""
    return [
        (_MEAN_SOURCE_COLUMNS | _TOTAL_SOURCE_COLUMNS)[name] for name in table.measures
    ]


def build_rounded_measures(
    table: MetricTable, totals: Mapping[str, Amount], counts: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a table's rounded measures from the sum and value count of each source column."""
    return {
        name: when(
            counts[source] > 0, _round_measure(name, totals[source], counts[source])
        )
        for name, source in zip(table.measures, get_source_columns(table))
    }


def compute_window_metrics(
    trips: DataFrame, table: MetricTable, window: int = WINDOW, **extra_aggs: Column
) -> DataFrame:
    """Aggregate trips by key and epoch-aligned `start_time` window, including any `extra_aggs`.

    Rows are not deduplicated, and each is assigned entirely to the window it starts in. Null keys
    are grouped like any other value. Rows without a start time are excluded.
    """
    aggregates = [F.count("*").alias("trip_count"), *_build_sum_aggregates(table)]
    measures = map(_finalize_measure, table.measures)
    return (
        with_small_parts(trips, get_source_columns(table))
        .groupBy(*table.keys, F.window("start_time", format_duration(window)))
        .agg(*aggregates, *(expr.alias(name) for name, expr in extra_aggs.items()))
        .select(*table.keys, "trip_count", *measures, *window_bounds(), *extra_aggs)
    )


def union_metric_tables(metrics: Mapping[MetricTable, DataFrame]) -> DataFrame:
    """Union the three metric tables, renaming both revenue and spending to `total_price`."""
    price_renames = {"total_revenue": "total_price", "total_spent": "total_price"}
    return union_all(
        df.withColumnsRenamed(price_renames).withColumn("metric_table", lit(table.name))
        for table, df in metrics.items()
    ).select(
        "metric_table",
        "driver_id",
        "passenger_id",
        "start_location_id",
        "end_location_id",
        "trip_count",
        "avg_duration",
        "avg_distance",
        "total_distance",
        "total_price",
        "window_start",
        "window_end",
    )


def _round_measure(measure: str, total: Amount, count: Column) -> Column:
    return total.rounded(count if measure in _MEAN_SOURCE_COLUMNS else 1)


# The next two functions are cached because building their expressions takes hundreds of JVM calls.
@cache
def _build_sum_aggregates(table: MetricTable) -> list[Column]:
    aggregates = []
    for name, source in zip(table.measures, get_source_columns(table)):
        aggregates += sum_columns(source)
        if name in _MEAN_SOURCE_COLUMNS:
            aggregates.append(F.count(finite(source)).alias(f"{source}_count"))
    return aggregates


@cache
def _finalize_measure(measure: str) -> Column:
    source = (_MEAN_SOURCE_COLUMNS | _TOTAL_SOURCE_COLUMNS)[measure]
    return _round_measure(
        measure, Amount.in_columns(source), col(f"{source}_count")
    ).alias(measure)
