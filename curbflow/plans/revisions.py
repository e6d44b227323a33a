"""Incremental metrics that count each trip once by retracting superseded versions.

Every row has a signed `weight`: its multiplicity, negative for a retraction. Metric rows store the
exact sums behind their rounded measures, so inserts and retractions are both applied by addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct, unix_date, when

from curbflow.functions.amounts import Amount, finite
from curbflow.functions.times import WINDOW, format_duration
from curbflow.operators.clustered import filter_by_id_prefixes, filter_by_ids
from curbflow.operators.frames import union_all
from curbflow.operators.latest import latest_per_key
from curbflow.operators.repeats import DuplicateIdBitmap
from curbflow.operators.skew import (
    estimate_splits_per_key,
    repartition_by_size,
    skew_join,
)
from curbflow.plans.metrics import (
    METRIC_INPUTS,
    METRIC_KEYS,
    get_source_columns,
    build_rounded_measures,
    window_bounds,
)
from curbflow.plans.stored_metrics import with_window_date
from curbflow.plans.trips import ARRIVAL_ORDER
from curbflow.schemas import DELIVERY_SCHEMA, MetricTable
from curbflow.session import materialize

WEIGHT_COLUMN = "weight"

# The delivery columns needed to compute the metrics.
VERSION_COLUMNS = ["trip_id", *ARRIVAL_ORDER, *METRIC_KEYS, *METRIC_INPUTS]


def history_to_versions(history: DataFrame) -> DataFrame:
    """Convert typed history rows to versions with a null arrival, so any delivery supersedes them."""
    null_delivery_columns = {
        field.name: lit(None).cast(field.dataType) for field in DELIVERY_SCHEMA
    }
    return _versions(history.withColumns(null_delivery_columns))


def standing(journal: DataFrame) -> DataFrame:
    """Reduce `compute_changelog` outputs to the active versions that can still be superseded."""
    with_trip_id = journal.filter(col("trip_id").isNotNull())
    return (
        with_trip_id.groupBy(VERSION_COLUMNS)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(col(WEIGHT_COLUMN) != 0)
    )


def compute_changelog(deliveries: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the inserts and retractions that `deliveries` add to the journal of earlier changes.

    A trip's latest delivery replaces all of its active versions, unless one of them arrived later.
    A delivery without a trip id replaces nothing. Most trips are delivered only once, and their
    rows reach the journal without being shuffled or materialized.
    """
    incoming = _versions(deliveries)
    duplicate_ids = DuplicateIdBitmap(
        incoming, filter_by_id_prefixes(journal, incoming, "trip_id"), "trip_id"
    )
    (duplicate_rows, unique_rows), (journal_matches, _) = duplicate_ids.split(
        incoming
    ), duplicate_ids.split(journal)
    candidates = materialize(latest_per_key(duplicate_rows, ["trip_id"], ARRIVAL_ORDER))
    active_versions = materialize(
        standing(filter_by_ids(journal_matches, candidates, "trip_id"))
    )
    arrival = struct(*ARRIVAL_ORDER)
    latest_arrivals = active_versions.groupBy("trip_id").agg(
        F.max(arrival).alias("to_beat")
    )
    upserts = materialize(
        candidates.join(latest_arrivals.hint("merge"), "trip_id", "left")
        .filter(col("to_beat").isNull() | (arrival > col("to_beat")))
        .drop("to_beat")
    )
    superseded = skew_join(
        active_versions, upserts.select("trip_id"), ["trip_id"], "semi"
    )
    return union_all(
        [
            upserts,
            unique_rows,
            superseded.withColumn(WEIGHT_COLUMN, -col(WEIGHT_COLUMN)),
        ]
    )


def compute_partial_sums(
    versions: DataFrame, table: MetricTable, window: int = WINDOW
) -> DataFrame:
    """Return `trip_count` and each source column's count and sum, by key and window.

    These are partial sums, mostly of one version each, since aggregating here would add a shuffle.
    Rows are pre-aggregated only for a key and window too large for one task, and for dates with no
    net change in trip count. This drops dates whose changes all cancel out, as with an unchanged
    redelivery. `versions` is scanned several times.
    """
    weight = col(WEIGHT_COLUMN)
    weighted_columns = [weight.alias("trip_count")]
    for name in get_source_columns(table):
        weighted_columns.append(
            when(isnotnull(name), weight).otherwise(0).alias(f"{name}_count")
        )
        weighted_columns.append((Amount.of(name) * weight).as_column(f"{name}_sum"))
    windowed = versions.select(
        *table.keys, F.window("start_time", format_duration(window)), *weighted_columns
    )
    sums = with_window_date(windowed.select("*", *window_bounds())).drop("window")
    sums = sums.select(*dict.fromkeys([*_place(table), *sums.columns]))

    epoch_day = unix_date("window_date")
    net_zero_days = [
        day
        for day, net_trips in sums.groupBy(epoch_day).sum("trip_count").collect()
        if not net_trips
    ]
    num_splits = estimate_splits_per_key(sums, [*table.keys, "window_start"])
    if not net_zero_days and num_splits is None:
        return sums
    should_merge = epoch_day.isin(net_zero_days) | (
        lit(False) if num_splits is None else num_splits > 1
    )
    return sums.filter(~should_merge).unionByName(
        materialize(_merge_partial_sums(sums.filter(should_merge), table))
    )


def finalize_window_metrics(sums: DataFrame, table: MetricTable) -> DataFrame:
    """Aggregate `compute_partial_sums` output into metrics, dropping windows without trips.

    The table's own columns come first. Rows are range-partitioned by date and key, ready to write.
    """
    metrics = _merge_partial_sums(
        _repartition_by_range(sums, table), table
    ).withColumns(_build_measures(table))
    return _select_nonempty_windows(metrics, sums, table)


def corrected(stored: DataFrame, sums: DataFrame, table: MetricTable) -> DataFrame:
    """Merge new partial sums into stored `finalize_window_metrics` output.

    Rows for other keys pass through unchanged. A single shuffle aggregates the sums, co-locates
    them with the stored rows and restores the range partitioning.
    """
    combined = _repartition_by_range(
        union_all([stored, sums.withColumn("touched", lit(True))]), table
    )
    merged = _merge_partial_sums(
        combined,
        table,
        *(F.max(name).alias(name) for name in ("touched", *table.measures)),
    )
    measures = {
        name: when(col("touched"), value).otherwise(col(name))
        for name, value in _build_measures(table).items()
    }
    return _select_nonempty_windows(merged.withColumns(measures), sums, table)


def _versions(trips: DataFrame) -> DataFrame:
    measures = {name: finite(name) for name in METRIC_INPUTS if name != "start_time"}
    return trips.withColumns(measures).select(
        *VERSION_COLUMNS, lit(1).cast("long").alias(WEIGHT_COLUMN)
    )


def _place(table: MetricTable) -> list[str]:
    return [*table.keys, "window_start", "window_end", "window_date"]


def _repartition_by_range(df: DataFrame, table: MetricTable) -> DataFrame:
    partition_columns = ["window_date", *table.keys, "window_start"]
    return repartition_by_size(df, df.count(), *partition_columns, by_range=True)


def _build_measures(table: MetricTable) -> dict[str, Column]:
    totals = {name: Amount.stored(f"{name}_sum") for name in get_source_columns(table)}
    counts = {name: col(f"{name}_count") for name in get_source_columns(table)}
    return build_rounded_measures(table, totals, counts)


def _select_nonempty_windows(
    metrics: DataFrame, sums: DataFrame, table: MetricTable
) -> DataFrame:
    columns = dict.fromkeys([*table.columns, *sums.columns])
    return metrics.filter(col("trip_count") > 0).select(*columns)


def _merge_partial_sums(
    sums: DataFrame, table: MetricTable, *extra_aggs: Column
) -> DataFrame:
    count_columns = [
        "trip_count",
        *(f"{name}_count" for name in get_source_columns(table)),
    ]
    amounts = {
        f"{name}_sum": Amount.stored(f"{name}_sum")
        for name in get_source_columns(table)
    }
    totals = sums.groupBy(_place(table)).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *(amount.sum().as_column(name) for name, amount in amounts.items()),
        *extra_aggs,
    )
    value_columns = [
        *map(col, count_columns),
        *(part for amount in amounts.values() for part in amount.parts),
    ]
    return totals.filter(greatest(*(column != 0 for column in value_columns)))
