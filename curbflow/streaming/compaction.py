"""Compaction of a running job's metric folders, so lookups don't have to wait for a scheduler."""

from __future__ import annotations

import time
from collections.abc import Callable

from curbflow.batch.upkeep import compact_store
from curbflow.schemas import METRIC_TABLES
from curbflow.session import short_lived
from curbflow.store.live import MetricStore
from curbflow.streaming.runtime import StreamJob


def wait_and_compact(
    job: StreamJob, every_seconds: float, until: Callable[[], bool] = lambda: False
) -> StreamJob:
    """Call `job.wait`, compacting with `every_seconds` between runs and once more at the end.

    The job's queries keep running during compaction and are stopped if it fails.
    """
    tables = [table for table in METRIC_TABLES if table.folder in job.queries]
    if not tables:
        raise ValueError("The job writes none of the metric folders.")
    store, next_run_at = (
        MetricStore.of_folders(job.spark, job.settings.output_root),
        0.0,
    )

    def compact_if_due() -> bool:
        nonlocal next_run_at
        if time.monotonic() >= next_run_at:
            with short_lived(job.spark):
                compact_store(store, tables)
            next_run_at = time.monotonic() + every_seconds
        return until()

    job.wait(until=compact_if_due)
    compact_store(store, tables)
    return job
