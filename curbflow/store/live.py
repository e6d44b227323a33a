"""A metric store that keeps lookups fast as its folders grow.

Compaction copies a folder's JSON lines into Parquet, partitioned by window date and sorted by key.
Readers scan the partitions they need and parse only the files that have arrived since. All rows are
retained, including superseded ones, so reads return the same rows before, during and after
compaction, and compacted source files can be left to the bucket's lifecycle rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbflow.functions.times import to_micros
from curbflow.operators.frames import union_all
from curbflow.plans.stored_metrics import scan_metric_lines, with_window_date
from curbflow.schemas import MetricTable
from curbflow.store.buckets import Bucket, FolderBucket
from curbflow.store.intake import MetricIngestor

COMPACTED = "compacted"

_WINDOW_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class MetricStore:
    """The metric folders of a `bucket`, with their compacted tables under `root`.

    Across repeated compactions, an instance retains the last `keep_versions` snapshots it wrote.
    A lookup must finish before its snapshot expires.
    """

    bucket: Bucket
    root: str
    keep_versions: int = 3
    _intakes: dict[str, MetricIngestor] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def of_folders(cls, spark: SparkSession, root: str) -> MetricStore:
        """Create a store that compacts the metric folders under `root` into a sibling folder."""
        return cls(FolderBucket(spark, root), f"{root}/{COMPACTED}")

    def compact(self, table: MetricTable, min_run_id: int = 1) -> int:
        """Compact the files that have arrived since the last run and return the file count."""

        def parse(lines: DataFrame, run_id: int) -> DataFrame:
            return with_window_date(_parse_stored_rows(lines, table, run_id))

        ingestor = self._intake(table)
        file_count = ingestor.run(parse, lambda *dfs: union_all(dfs), min_run_id)
        ingestor.expire(self.keep_versions)
        return file_count

    def is_empty(self, table: MetricTable) -> bool:
        """Return whether the table has no compacted rows and no part files."""
        snapshot = self._intake(table).version()
        return not (snapshot and snapshot.partitions) and not self.bucket.has_files(
            table
        )

    def rows(
        self,
        table: MetricTable,
        start: datetime | None = None,
        end: datetime | None = None,
        *,
        worth_parsing: Column | None = None,
        numbered: bool = True,
    ) -> DataFrame:
        """Return stored rows with their source metadata and `compacted_by` run ID, if any.

        The result includes at least all rows whose window lies between `start` and `end`, except
        uncompacted rows whose `line` fails the `worth_parsing` filter. If `numbered` is false,
        `line_no` may be null.
        """
        ingestor = self._intake(table)
        snapshot = ingestor.version()
        lines = ingestor.lines_since(snapshot, numbered)
        uncompacted_df = _parse_stored_rows(
            lines if worth_parsing is None else lines.filter(worth_parsing), table
        )
        if not snapshot:
            return uncompacted_df
        # A malformed window can end before its partition date, so prune by min/max timestamps.
        if start:
            snapshot = snapshot.reaching("window_start", at_least=to_micros(start))
        if end:
            snapshot = snapshot.reaching("window_end", at_most=to_micros(end))
        return snapshot.read().drop("window_date").unionByName(uncompacted_df)

    def _intake(self, table: MetricTable) -> MetricIngestor:
        if (generation := self.bucket.generation(table)) not in self._intakes:
            self._intakes[generation] = MetricIngestor(
                self.bucket, self.root, table, ranges_of=_WINDOW_COLUMNS
            )
        return self._intakes[generation]


def _parse_stored_rows(
    lines: DataFrame, table: MetricTable, run_id: int | None = None
) -> DataFrame:
    parsed_df = scan_metric_lines(lines, [table], table.columns).drop("metric_table")
    return parsed_df.withColumn("compacted_by", lit(run_id).cast("int"))
