"""Replay a captured feed as a sequence of deliveries in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from curbflow.functions.times import SECOND, window_start_micros
from curbflow.session import materialize, release_materialized
from curbflow.sources.files import FileSystem

_DELIVERY_PREFIX = "delivery-"


def landing_glob(landing_dir: str) -> str:
    """Return the glob pattern for streaming the output of `replay_deliveries`."""
    return f"{landing_dir}/{_DELIVERY_PREFIX}*"


def replay_deliveries(
    df: DataFrame, boundaries: Sequence[datetime], landing_dir: str
) -> Iterator[int]:
    """Write rows to `landing_dir` one delivery at a time, yielding after each so a job can run.

    Rows are split by `arrived_at`, and a row on a boundary belongs to the later delivery. Each
    delivery is written atomically and existing `offset_id` values are skipped, so a replay can be
    rerun after a crash or with more rows. Yields the 1-based number of each completed delivery.
    """
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession)
    delivery_count = sum(
        name.startswith(_DELIVERY_PREFIX) for name in fs.names_in(landing_dir)
    )
    if is_rerun := delivery_count > 0:
        existing_df = spark.read.schema(df.schema).parquet(landing_glob(landing_dir))
        df = materialize(df.join(existing_df, "offset_id", "anti"))
    interval_bounds = [None, *sorted(boundaries), None]
    for delivery_number, (start, end) in enumerate(
        zip(interval_bounds, interval_bounds[1:]), start=1
    ):
        delivery_df = df
        if start is not None:
            delivery_df = delivery_df.filter(col("arrived_at") >= start)
        if end is not None:
            delivery_df = delivery_df.filter(col("arrived_at") < end)
        if not (is_rerun and delivery_df.isEmpty()):
            delivery_count += 1
            fs.create_table(
                f"{landing_dir}/{_DELIVERY_PREFIX}{delivery_count:06d}", delivery_df
            )
        yield delivery_number
    if is_rerun:
        release_materialized(df)


def period_starts(df: DataFrame, period_micros: int) -> list[datetime]:
    """Return the sorted start times of the epoch-aligned periods in which rows arrived."""
    starts = (
        df.select(window_start_micros("arrived_at", period_micros)).distinct().collect()
    )
    return sorted(
        datetime.fromtimestamp(start / SECOND, timezone.utc) for (start,) in starts
    )


def equal_interval_boundaries(df: DataFrame, num_deliveries: int) -> list[datetime]:
    """Return the timestamps that split the arrival time range into equal intervals."""
    arrival_seconds = unix_seconds("arrived_at")
    first, last = (
        ts or 0 for ts in df.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    )
    boundaries = (
        first + (last - first) * step / num_deliveries
        for step in range(1, num_deliveries)
    )
    return [datetime.fromtimestamp(boundary, timezone.utc) for boundary in boundaries]
