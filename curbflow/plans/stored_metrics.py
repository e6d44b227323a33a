"""Read, validate and roll up the metric lines written by earlier runs.

The input follows `schemas.METRIC_LINE_SCHEMA`: either a bucket inventory or the output of
`sources.metric_folders.read_lines`. Reruns and concurrent writers may have stored duplicates of a
key and window. These are resolved by last-write-wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from curbflow import schemas
from curbflow.functions import json_fields as js
from curbflow.functions.amounts import MILLION, millionths, total, sum_or_null
from curbflow.functions.times import truncate_to_hour, parse_stored_time
from curbflow.operators.latest import latest_per_key
from curbflow.plans.messages import FIELD_READERS, FieldReader, parse_json_fields
from curbflow.schemas import (
    METRIC_FIELDS_SCHEMA,
    METRIC_TABLES,
    ROUTE_KEYS,
    MetricTable,
)
from curbflow.sources.metric_folders import is_table_part_file

WRITE_ORDER = ("modified_at", "object_key", "line_no")
UNKNOWN_DISTRICT = "unknown"

_ALL_KEYS = ("driver_id", "passenger_id", *ROUTE_KEYS)
_LINE_READERS = {
    **FIELD_READERS,
    schemas.TIME: FieldReader(lambda source, name: parse_stored_time(js.field(name))),
}


def source_table_name(tables: Sequence[MetricTable] = METRIC_TABLES) -> Column:
    """Return the table name for lines in committed part files, or null for other objects."""
    return coalesce(*(when(is_table_part_file(table), table.name) for table in tables))


def scan_metric_lines(
    lines: DataFrame,
    tables: Sequence[MetricTable] = METRIC_TABLES,
    fields: Sequence[str] = tuple(METRIC_FIELDS_SCHEMA.names),
) -> DataFrame:
    """Return one row per JSON object in the tables' part files, with `fields` and source metadata.

    Blank and truncated lines are skipped. Fields that are missing or of the wrong type are null.
    """
    return parse_lines(lines, tables, fields).filter("is_object").drop("is_object")


def parse_lines(
    lines: DataFrame,
    tables: Sequence[MetricTable] = METRIC_TABLES,
    fields: Sequence[str] = tuple(METRIC_FIELDS_SCHEMA.names),
) -> DataFrame:
    """Parse like `scan_metric_lines`, but keep malformed lines with `is_object` set to false."""
    is_part_file = is_table_part_file(tables[0])
    for table in tables[1:]:
        is_part_file |= is_table_part_file(table)
    schema = schemas.struct_of(
        **{name: METRIC_FIELDS_SCHEMA[name].dataType for name in fields}
    )
    parsed = parse_json_fields(
        lines.filter(is_part_file & col("line").isNotNull()),
        "line",
        schema,
        _LINE_READERS,
    )
    return parsed.select(
        *WRITE_ORDER,
        source_table_name(tables).alias("metric_table"),
        *fields,
        "is_object",
    )


def get_stored_rows(lines: DataFrame, table: MetricTable) -> DataFrame:
    """Return a table's rows exactly as stored, including duplicates."""
    return scan_metric_lines(lines, [table], table.columns).select(*table.columns)


def get_latest_rows(
    lines: DataFrame, table: MetricTable, predicate: Column | None = None
) -> DataFrame:
    """Return the latest row per key and window, among the stored rows that match `predicate`."""
    metrics = scan_metric_lines(lines, [table], table.columns).filter(
        col("window_start").isNotNull()
    )
    metrics = metrics if predicate is None else metrics.filter(predicate)
    latest = latest_per_key(
        metrics.drop("metric_table"), [*table.keys, "window_start"], WRITE_ORDER
    )
    return latest.select(*table.columns)


def count_skipped_objects(lines: DataFrame) -> int:
    """Count the objects that aren't committed part files of a metric table."""
    return (
        lines.filter(source_table_name().isNull())
        .select("object_key")
        .distinct()
        .count()
    )


def count_malformed_lines(parsed: DataFrame) -> int:
    """Count the `parse_lines` rows that aren't a single JSON object. Empty files don't count."""
    return parsed.filter(~col("is_object")).count()


def compact(lines: DataFrame, table: MetricTable) -> DataFrame:
    """Return the latest row per key and window, with source metadata and a `versions` count."""
    metrics = scan_metric_lines(lines, [table]).filter(col("window_start").isNotNull())
    return deduplicate_metrics(
        metrics.drop("metric_table").withColumn("versions", lit(1))
    )


def deduplicate_metrics(
    metrics: DataFrame, keys: Sequence[str] = _ALL_KEYS
) -> DataFrame:
    """Keep the last written row per key and window, summing `versions` across duplicates."""
    renamed = metrics.withColumnRenamed("versions", "_versions")
    keys = [*keys, "window_start"]
    return latest_per_key(renamed, keys, WRITE_ORDER, versions=F.sum("_versions")).drop(
        "_versions"
    )


def with_window_date(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("window_date", to_date("window_start"))


def reconcile_trip_counts(lines: DataFrame) -> DataFrame:
    """Compare trip counts across the metric tables and count duplicate rows, per window.

    All tables count the same trips, so a mismatch suggests missing files.
    """
    metrics = scan_metric_lines(
        lines, fields=[*_ALL_KEYS, "trip_count", "window_start"]
    )
    table_keys = [
        when(col("metric_table") == table.name, col(key)).alias(key)
        for table in METRIC_TABLES
        for key in table.keys
    ]
    per_key = (
        metrics.filter(col("window_start").isNotNull())
        .groupBy("window_start", "metric_table", *table_keys)
        .agg(F.sum("trip_count").alias("trips"), (count("*") - 1).alias("repeats"))
    )

    def sum_trips(table: MetricTable) -> Column:
        trip_count = F.sum(when(col("metric_table") == table.name, col("trips")))
        return coalesce(trip_count, lit(0))

    driver_trips, passenger_trips, route_trips = (
        sum_trips(table) for table in METRIC_TABLES
    )
    return per_key.groupBy("window_start").agg(
        driver_trips.alias("driver_trips"),
        passenger_trips.alias("passenger_trips"),
        route_trips.alias("route_trips"),
        F.sum("repeats").alias("repeated_rows"),
        when(
            (driver_trips != passenger_trips) | (driver_trips != route_trips),
            "mismatch",
        )
        .when(F.sum("repeats") > 0, "repeated")
        .otherwise("ok")
        .alias("status"),
    )


def roll_up_driver_days(driver_metrics: DataFrame) -> DataFrame:
    """Roll up five-minute driver metrics by day, weighting mean durations by trip count."""
    has_duration = col("avg_duration").isNotNull() & (col("trip_count") > 0)
    weight = when(has_duration, col("trip_count"))
    total_minutes = F.sum(millionths("avg_duration") * weight) / MILLION
    return driver_metrics.groupBy(
        "driver_id", to_date("window_start").alias("metric_date")
    ).agg(
        count("*").alias("active_windows"),
        F.sum("trip_count").alias("trip_count"),
        (total_minutes / F.sum(weight)).alias("avg_duration"),
        sum_or_null("total_distance").alias("total_distance"),
        sum_or_null("total_revenue").alias("total_revenue"),
    )


def roll_up_district_flows(route_metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up route metrics by hour and district pair, with each pair's share of origin trips."""
    flows = route_metrics
    for join_key, district_column in zip(ROUTE_KEYS, ("from_district", "to_district")):
        districts = locations.select(
            col("location_id").alias(join_key), col("district").alias(district_column)
        )
        flows = flows.join(districts, join_key, "left").fillna(
            UNKNOWN_DISTRICT, subset=[district_column]
        )
    hourly = flows.groupBy(
        truncate_to_hour("window_start").alias("hour_start"),
        "from_district",
        "to_district",
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        total("total_revenue").alias("total_revenue"),
    )
    # Each window partition holds at most one row per destination district.
    origin_total = F.sum("trip_count").over(
        Window.partitionBy("hour_start", "from_district")
    )
    return hourly.withColumn("origin_share", col("trip_count") / origin_total)
