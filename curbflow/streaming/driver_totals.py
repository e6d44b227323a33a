"""A streaming job that maintains each driver's running totals and last known location."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from curbflow.functions.amounts import total
from curbflow.operators.frames import all_present
from curbflow.operators.latest import latest_per_key
from curbflow.session import materialize
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.streaming.runtime import StreamJob, StreamSettings

DRIVER_TOTALS = "driver-totals"

_LAST_TRIP_COLUMNS = ("start_time", "offset_id", "trip_id", "end_location_id")
INPUT_COLUMNS = ("driver_id", "distance_km", "price", *_LAST_TRIP_COLUMNS)


def start_driver_totals(
    trips: DataFrame, settings: StreamSettings, fold_every: int = 30
) -> StreamJob:
    """Start a query that upserts driver totals by appending only the rows changed in each batch.

    Totals are kept in the query's state, and the latest row per driver in the table is current.
    Writes are idempotent: a retried batch is not appended if its ID is already committed.
    """
    last_trip = F.max(struct(*_LAST_TRIP_COLUMNS))
    totals = (
        trips.filter(all_present("driver_id", "start_time"))
        .groupBy("driver_id")
        .agg(
            count("*").alias("trip_count"),
            total("distance_km").alias("total_distance"),
            total("price").alias("total_revenue"),
            last_trip["start_time"].alias("last_start_time"),
            last_trip["trip_id"].alias("last_trip_id"),
            last_trip["end_location_id"].alias("last_location_id"),
        )
    )
    table = _table(trips.sparkSession, settings, fold_every=fold_every)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Always materialize the batch, since Spark only commits its state when it is consumed.
        materialized_df = materialize(
            updates_df.withColumn("batch", lit(batch_id).cast("long"))
        )
        table.add(batch_id, materialized_df)

    job = StreamJob(trips.sparkSession, settings)
    return job.for_each_batch(totals, DRIVER_TOTALS, upsert_batch, mode="update")


def read_driver_totals(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return _table(spark, settings).read().drop("batch")


def _table(
    spark: SparkSession, settings: StreamSettings, **compaction_options: int
) -> IncrementalAggregateTable:
    deduplicate = partial(latest_per_key, keys=["driver_id"], order=["batch"])
    path = settings.folder(DRIVER_TOTALS)
    return IncrementalAggregateTable(
        spark,
        path,
        deduplicate,
        keep_versions=settings.keep_versions,
        **compaction_options,
    )
