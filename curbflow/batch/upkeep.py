"""Compaction, repair and incremental updates of stored metrics."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curbflow.operators.upsert import ACTION_COLUMN, INSERTED, UPDATED
from curbflow.plans import lateness, segments, sketches
from curbflow.plans.metrics import compute_window_metrics
from curbflow.plans.stored_metrics import compact, deduplicate_metrics, with_window_date
from curbflow.schemas import METRIC_TABLES, MetricTable
from curbflow.session import run_concurrently, materialize
from curbflow.sources.increments import AggregateFn, IncrementalAggregateTable
from curbflow.sources.metric_folders import publish_folder
from curbflow.sources.receipts import RECEIPTS, fold_receipts, unmerged
from curbflow.sources.versioned import VersionedTable
from curbflow.store.buckets import Bucket
from curbflow.store.intake import MetricIngestor
from curbflow.store.live import MetricStore


def sync_metric_folders(trips: DataFrame, root: str) -> None:
    """Sync the JSON metric folders under `root` to contain exactly the metrics of `trips`.

    Up-to-date folders are skipped, so reruns are idempotent and resume an interrupted run.
    Corrected metrics are written as the next generation, which all readers then use.
    """

    def sync_table(table: MetricTable) -> None:
        publish_folder(compute_window_metrics(trips, table), f"{root}/{table.folder}")

    run_concurrently(
        trips.sparkSession, *(partial(sync_table, table) for table in METRIC_TABLES)
    )


def compact_latest(
    bucket: Bucket, root: str, tables: Sequence[MetricTable] = METRIC_TABLES
) -> int:
    """Incrementally compact new files into `root`, keeping only each table's latest valid rows.

    Returns the number of new files read. Use a `MetricStore` to also retain superseded rows.
    """

    def compact_table(table: MetricTable) -> int:
        return MetricIngestor(bucket, root, table).run(
            parse=lambda lines, _: with_window_date(compact(lines, table)),
            combine=lambda stored, new: deduplicate_metrics(stored.unionByName(new)),
        )

    return sum(
        run_concurrently(
            bucket.spark, *(partial(compact_table, table) for table in tables)
        )
    )


def compact_store(
    store: MetricStore,
    tables: Sequence[MetricTable] = METRIC_TABLES,
    min_number: int = 1,
) -> int:
    """Compact the given tables of a store once. Returns the number of files compacted."""
    tasks = (partial(store.compact, table, min_number) for table in tables)
    return sum(run_concurrently(store.bucket.spark, *tasks))


def upsert_recomputed_metrics(
    trips: DataFrame, table: MetricTable, target: VersionedTable
) -> None:
    """Recompute metrics from `trips` and upsert them into `target` by key and window."""
    target.merge(
        with_window_date(compute_window_metrics(trips, table)),
        [*table.keys, "window_start"],
    )


def write_on_time_metrics(
    trips: DataFrame, table: MetricTable, target: VersionedTable
) -> None:
    """Write metrics that exclude late-arriving rows, matching the output of a live stream."""
    target.replace(
        with_window_date(
            compute_window_metrics(trips.filter(~lateness.is_late_arrival()), table)
        )
    )


def repair_late_windows(
    trips: DataFrame, table: MetricTable, target: VersionedTable
) -> DataFrame:
    """Recompute and upsert the windows with late-arriving rows, and return the corrections."""
    corrected = materialize(lateness.recompute_late_windows(trips, table))
    target.merge(
        with_window_date(corrected.select(*table.columns)),
        [*table.keys, "window_start"],
    )
    action = when(col("old_trip_count") == 0, INSERTED).otherwise(UPDATED)
    return corrected.withColumn(ACTION_COLUMN, action)


def summary_table(
    spark: SparkSession, path: str, aggregate_fn: AggregateFn, compact_every: int = 30
) -> IncrementalAggregateTable:
    """Open an incremental table of trip summaries that tracks which deliveries it has merged."""
    return IncrementalAggregateTable(
        spark, path, aggregate_fn, compact_every, side_folds={RECEIPTS: fold_receipts}
    )


def segment_totals_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    return summary_table(spark, path, segments.add_totals)


def daily_reach_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    return summary_table(spark, path, sketches.add_daily_reach)


def merge_new_deliveries(
    trips: DataFrame,
    table: IncrementalAggregateTable,
    summarise: Callable[[DataFrame], DataFrame],
    daily_from: date = date.max,
) -> None:
    """Summarise the deliveries not yet merged into a `summary_table` and append the result.

    `trips` may be the full feed or any subset, including out-of-order, late or replayed deliveries.
    Arrivals before `daily_from` form a single increment; from then on, each date gets its own.
    """
    with unmerged(trips, table) as batch:
        split_index = bisect_left(batch.dates, daily_from)
        for dates in [
            batch.dates[:split_index],
            *([day] for day in batch.dates[split_index:]),
        ]:
            if dates or not table.next_number():
                increment = batch.within(dates)
                table.add(
                    table.next_number(),
                    summarise(increment.rows),
                    **{RECEIPTS: increment.receipts},
                )


def update_segment_totals(
    trips: DataFrame, totals: IncrementalAggregateTable, daily_from: date
) -> None:
    """Bulk load the trips that arrived before `daily_from`, then add one increment per date."""
    merge_new_deliveries(trips, totals, segments.partial_totals, daily_from)
