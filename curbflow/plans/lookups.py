"""Individual lookups against stored metrics.

A lookup returns the stored rows whose window lies entirely within the time range, without
sorting, merging or rounding. The result is lazy, so the caller decides whether to collect it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbflow.functions.times import read_moment
from curbflow.plans.stored_metrics import deduplicate_metrics, get_stored_rows
from curbflow.schemas import (
    DRIVER_METRICS,
    PASSENGER_METRICS,
    ROUTE_METRICS,
    MetricTable,
)
from curbflow.sources.metric_folders import is_table_part_file
from curbflow.store.live import MetricStore


class NotFoundError(LookupError):
    """Raised when a metric folder has no part files or a `must_match` lookup finds no rows."""


def parse_time_bound(text: str | None) -> datetime | None:
    """Parse a time range bound. Return None (unbounded) for None or an empty string."""
    return read_moment(text) if text else None


@dataclass(frozen=True)
class Lookup:
    table: MetricTable
    equal_to: Mapping[str, str | int]
    start: datetime | None
    end: datetime | None

    @classmethod
    def of_driver(
        cls, driver_id: str, start: str | None = None, end: str | None = None
    ) -> Lookup:
        return cls(
            DRIVER_METRICS,
            {"driver_id": driver_id},
            parse_time_bound(start),
            parse_time_bound(end),
        )

    @classmethod
    def of_passenger(
        cls, passenger_id: str, start: str | None = None, end: str | None = None
    ) -> Lookup:
        key_filters = {"passenger_id": passenger_id}
        return cls(
            PASSENGER_METRICS,
            key_filters,
            parse_time_bound(start),
            parse_time_bound(end),
        )

    @classmethod
    def of_route(
        cls,
        origin: int | None = None,
        destination: int | None = None,
        start: str | None = None,
        end: str | None = None,
    ) -> Lookup:
        """Build a route lookup. Only None matches any location, since 0 is a valid location ID."""
        endpoints = zip(ROUTE_METRICS.keys, (origin, destination))
        key_filters = {
            key: location for key, location in endpoints if location is not None
        }
        return cls(
            ROUTE_METRICS, key_filters, parse_time_bound(start), parse_time_bound(end)
        )

    def in_folder(
        self, spark: SparkSession, root: str, *, must_match: bool = False
    ) -> DataFrame:
        """Run `in_store` against the metric folders under `root`."""
        return self.in_store(MetricStore.of_folders(spark, root), must_match=must_match)

    def in_store(self, store: MetricStore, *, must_match: bool = False) -> DataFrame:
        """Query the compacted date partitions in range and the files written since compaction.

        Raise `NotFoundError` if the table has no files.
        """
        if store.is_empty(self.table):
            raise NotFoundError(f"There are no part files in {self.table.folder}.")
        candidates = self._stored_in(store, numbered=False).select(*self.table.columns)
        return self.in_rows(candidates, must_match=must_match)

    def latest_in_store(
        self, store: MetricStore, *, must_match: bool = False
    ) -> DataFrame:
        """Like `in_store`, but deduplicate to the last written row per key and window start, adding
        its version count (`versions`) and compaction run (`compacted_by`)."""
        # Versions can have different window ends, so apply the end bound after deduplication.
        candidates = replace(self, end=None).in_rows(
            self._stored_in(store, numbered=True)
        )
        latest = deduplicate_metrics(
            candidates.withColumn("versions", lit(1)), self.table.keys
        )
        latest = latest.select(*self.table.columns, "versions", "compacted_by")
        return self.in_rows(latest, must_match=must_match)

    def in_lines(self, lines: DataFrame, *, must_match: bool = False) -> DataFrame:
        """Query the raw lines of a bucket's files. Raise `NotFoundError` if no part files exist."""
        if lines.filter(is_table_part_file(self.table)).isEmpty():
            raise NotFoundError(f"There are no part files in {self.table.folder}.")
        candidates = get_stored_rows(lines.filter(self._may_match()), self.table)
        return self.in_rows(candidates, must_match=must_match)

    def in_compacted(
        self, compacted: DataFrame, *, must_match: bool = False
    ) -> DataFrame:
        """Query a table partitioned by `window_date`, pruning partitions outside the range."""
        if self.start:
            compacted = compacted.filter(col("window_date") >= self.start.date())
        if self.end:
            compacted = compacted.filter(col("window_date") <= self.end.date())
        return self.in_rows(
            compacted.select(*self.table.columns), must_match=must_match
        )

    def in_rows(self, metrics: DataFrame, *, must_match: bool = False) -> DataFrame:
        """Filter typed metric rows. With `must_match`, raise `NotFoundError` if none match."""
        for key, value in self.equal_to.items():
            metrics = metrics.filter(col(key) == value)
        if self.start:
            metrics = metrics.filter(col("window_start") >= self.start)
        if self.end:
            metrics = metrics.filter(col("window_end") <= self.end)
        if must_match and metrics.isEmpty():
            raise NotFoundError(
                f"Nothing in {self.table.folder} matches {dict(self.equal_to)}."
            )
        return metrics

    def _stored_in(self, store: MetricStore, numbered: bool) -> DataFrame:
        bounds = self.start, self.end
        return store.rows(
            self.table, *bounds, worth_parsing=self._may_match(), numbered=numbered
        )

    def _may_match(self) -> Column:
        """Build a prefilter: a `line` without escapes can only match if it contains the ID."""
        line = col("line")
        ids = [x for x in self.equal_to.values() if isinstance(x, str)]
        return reduce(
            and_, (line.contains(id_) | line.contains("\\") for id_ in ids), lit(True)
        )
