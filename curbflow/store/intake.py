"""Exactly-once ingestion of a metric folder's JSON files into a Parquet table.

A run first commits a manifest of the files to ingest. It then rewrites the affected date partitions
in a single table commit that also records the run ID and source position. Every snapshot therefore
identifies exactly which files it contains, and a run that fails between the two commits is
completed by the next run. Source files are never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from curbflow.operators.clustered import cluster_by
from curbflow.schemas import MetricTable
from curbflow.session import materialize, release_materialized
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.sources.versioned import MergeFn, TableSnapshot, VersionedTable
from curbflow.store.buckets import FILE_KEY_COLUMNS, Bucket

# Takes the lines of a run's files and the run ID, and returns the rows to store.
ParseFn = Callable[[DataFrame, int], DataFrame]


def metric_table(
    spark: SparkSession,
    root: str,
    table: MetricTable,
    ranges_of: tuple[str, ...] = (),
    arranged: bool = False,
) -> VersionedTable:
    """Return a Parquet metric table, sorted by key so that lookups can skip most files."""
    path = f"{root}/{table.folder}"
    sort_columns = [*table.keys, "window_start"]
    return VersionedTable(spark, path, "window_date", sort_columns, ranges_of, arranged)


class MetricIngestor:
    """Ingests files from a bucket into `metric_table(root, table)`. Assumes no concurrent runs."""

    def __init__(
        self,
        bucket: Bucket,
        root: str,
        table: MetricTable,
        ranges_of: tuple[str, ...] = (),
    ):
        self._bucket, self._table = bucket, table
        self._stored = metric_table(bucket.spark, root, table, ranges_of)
        self._generation = bucket.generation(table)
        self._lists = f"{root}/{table.folder}/taken/{self._generation}"
        self._own_lists: IncrementalAggregateTable | None = None

    def version(self) -> TableSnapshot | None:
        """Return the latest snapshot, or None if the folder's current generation has none."""
        snapshot = self._stored.current()
        return (
            snapshot
            if snapshot and snapshot.note.get("source") == self._generation
            else None
        )

    def lines_since(
        self, snapshot: TableSnapshot | None, numbered: bool = True
    ) -> DataFrame:
        """Return the lines of the files that are not included in `snapshot`."""
        files = self._files_since(snapshot, thorough=False) if snapshot else None
        return self._bucket.lines(self._table, files, numbered)

    def run(self, parse: ParseFn, combine: MergeFn, min_run_id: int = 1) -> int:
        """Ingest new files and return the file count. This is a no-op if there are none.

        Runs that ingest files get increasing IDs, starting from `min_run_id`.
        """
        manifests = self._lists_to_extend()
        last_run_id = self._last_run(self.version())
        file_count = (
            self._finish(manifests, parse, combine)
            if manifests.next_number() > last_run_id + 1
            else 0
        )
        new_files = materialize(self._files_since(self.version(), thorough=True))
        if not self.version() or not new_files.isEmpty():
            run_id = max(manifests.next_number(), min_run_id)
            manifests.add(run_id, new_files.withColumn("run", lit(run_id)))
            file_count += self._finish(manifests, parse, combine)
        release_materialized(new_files)
        return file_count

    def expire(self, keep_versions: int) -> None:
        """Delete date partitions that this instance wrote and later superseded."""
        self._stored.expire(keep_versions)

    def _finish(
        self, manifests: IncrementalAggregateTable, parse: ParseFn, combine: MergeFn
    ) -> int:
        run_id = manifests.next_number() - 1
        snapshot = self.version()
        files = manifests.newest() if snapshot else manifests.unfolded()
        prev_position = lit(snapshot.note["position"] if snapshot else None).cast(
            "long"
        )
        file_count, position = files.agg(
            count("*"), coalesce(F.max("position"), prev_position)
        ).first()
        parsed_df = parse(self._bucket.lines(self._table, files, True), run_id)
        metadata = {"source": self._generation, "run": run_id, "position": position}
        if snapshot:
            self._stored.revise(parsed_df, combine, metadata)
        else:
            self._stored.replace(parsed_df, metadata)
        return file_count

    def _files_since(self, snapshot: TableSnapshot | None, thorough: bool) -> DataFrame:
        position = snapshot.note["position"] if snapshot else None
        files, overlap_filter = self._bucket.listing(self._table, position, thorough)
        if not snapshot:
            return files
        # Open the manifests after the snapshot so that they cover all of its runs.
        manifest_df = self._open_lists().unfolded()
        ingested_files = manifest_df.filter(
            overlap_filter & (col("run") <= self._last_run(snapshot))
        )
        return files.join(ingested_files.hint("merge"), FILE_KEY_COLUMNS, "anti")

    def _lists_to_extend(self) -> IncrementalAggregateTable:
        """Return the cached manifest table, refreshing it if another writer has appended.

        Reusing the instance lets it clean up the increments that it compacts.
        """
        manifests = self._open_lists()
        if (
            not self._own_lists
            or self._own_lists.next_number() != manifests.next_number()
        ):
            self._own_lists = manifests
        return self._own_lists

    def _open_lists(self) -> IncrementalAggregateTable:
        spark = self._bucket.spark
        return IncrementalAggregateTable(
            spark, self._lists, lambda files: cluster_by(files, "modified_at")
        )

    @staticmethod
    def _last_run(snapshot: TableSnapshot | None) -> int:
        return snapshot.note["run"] if snapshot else -1
