"""The three metric tables, bootstrapped from history and updated as trips and revisions stream in.

Each batch first commits its changes to a journal, which later batches use to look up a trip's
current version. Each table then rewrites the affected date partitions in a single commit that
records its journal offset, so a retried batch only updates the tables that haven't applied it.
The journal is compacted to the current version of each trip, clustered by trip ID.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from curbflow.operators.clustered import cluster_by
from curbflow.plans import revisions
from curbflow.schemas import METRIC_TABLES, MetricTable
from curbflow.session import run_concurrently, materialize
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.store.intake import metric_table
from curbflow.streaming.runtime import StreamJob, StreamSettings

REVISED_METRICS = "revised-metrics"
TRIP_JOURNAL = "trip-journal"


class UpsertMetrics:
    """Maintains the metric tables, rewriting affected partitions every `rewrite_every` batches.

    Increase `rewrite_every` when a date partition is much larger than a batch. Batches between
    rewrites only write their own changes, which `read` applies using merge-on-read.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        rewrite_every: int = 1,
        fold_every: int = 30,
    ):
        if not 1 <= rewrite_every <= fold_every:
            raise ValueError(
                "The tables must be rewritten at least as often as the journal folds."
            )
        self._spark = spark
        self._settings = settings
        self._rewrite_every = rewrite_every
        self._open_journal = partial(
            IncrementalAggregateTable,
            spark,
            settings.folder(TRIP_JOURNAL),
            lambda changes: cluster_by(revisions.standing(changes), "trip_id"),
            fold_every,
            # Changes between the last two compactions may not have been applied to the tables yet.
            max(settings.keep_versions, 2),
        )
        self._journal = self._open_journal()
        root = settings.folder(REVISED_METRICS)
        self._tables = {
            table: metric_table(spark, root, table, arranged=True)
            for table in METRIC_TABLES
        }

    def load(self, history: DataFrame) -> None:
        """Bootstrap the metric tables from the typed trip history, unless already initialized."""
        self._journal.add(0, revisions.history_to_versions(history))

        def bootstrap_table(table: MetricTable) -> None:
            if not self._tables[table].exists():
                partial_sums = revisions.compute_partial_sums(
                    self._journal.newest(), table, self._settings.window
                )
                self._tables[table].replace(
                    revisions.finalize_window_metrics(partial_sums, table),
                    {"journal": 0},
                )

        if self._journal.next_number() == 1:
            run_concurrently(
                self._spark,
                *(partial(bootstrap_table, table) for table in METRIC_TABLES),
            )

    def start(self, trips: DataFrame) -> StreamJob:
        """Apply streamed trips, which may be out of order or arbitrarily late. Run `load` first."""
        if not all(target.exists() for target in self._tables.values()):
            raise ValueError("Load the history first, even if it is empty.")
        job = StreamJob(self._spark, self._settings)
        return job.for_each_batch(trips, REVISED_METRICS, self._apply)

    def read(self, table: MetricTable) -> DataFrame:
        """Read a table as of the latest batch, with `window_date` for `Lookup.in_compacted`."""
        snapshot = self._tables[table].current()
        journal = self._open_journal()
        if not snapshot:
            raise FileNotFoundError("The history hasn't been loaded.")
        df = snapshot.read()
        applied_offset = snapshot.note["journal"]
        if journal.next_number() > applied_offset + 1:
            deltas = revisions.compute_partial_sums(
                journal.after(applied_offset), table, self._settings.window
            )
            deltas, epoch_day = materialize(deltas), unix_date("window_date")
            is_affected = epoch_day.isin(
                [day for (day,) in deltas.select(epoch_day).distinct().collect()]
            )
            updated_df = revisions.corrected(df.filter(is_affected), deltas, table)
            df = df.filter(~is_affected).unionByName(updated_df)
        return df.select(*table.columns, "window_date")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        offset = batch_id + 1
        next_offset = self._journal.next_number()
        if offset == next_offset:
            self._journal.add(
                offset, revisions.compute_changelog(batch_df, self._journal.unfolded())
            )
        elif offset != next_offset - 1:
            raise RuntimeError(
                "The stream's checkpoint doesn't belong to these tables."
            )
        run_concurrently(
            self._spark,
            *(partial(self._rewrite, table, offset) for table in METRIC_TABLES),
        )

    def _rewrite(self, table: MetricTable, offset: int) -> None:
        target = self._tables[table]
        applied_offset = target.current().note["journal"]
        if offset - applied_offset >= self._rewrite_every:
            deltas = revisions.compute_partial_sums(
                self._journal.after(applied_offset), table, self._settings.window
            )
            target.revise(
                deltas, partial(revisions.corrected, table=table), {"journal": offset}
            )
            target.expire(self._settings.keep_versions)
