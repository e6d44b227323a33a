"""Tables built from numbered increments, each committed exactly once by a marker file.

An increment may include named side tables, such as a record of the input it processed. A single
marker commits the main rows and the side tables atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbflow.session import run_concurrently, configure
from curbflow.sources.files import FileSystem

AggregateFn = Callable[[DataFrame], DataFrame]


class NumberedTableLog:
    """A log of Parquet folders committed by marker files, so no folder rename is needed.

    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure(spark)
        self._files = FileSystem(spark)
        self._path = path
        marker_names = (
            name
            for name in self._files.names_in(f"{path}/_committed")
            if name[0].isdigit()
        )
        self._names = {int(name.partition("-")[0]): name for name in marker_names}
        self._own_folders: dict[int, list[str]] = {}

    def numbers(self) -> list[int]:
        return sorted(self._names)

    def add(
        self, version: int, df: DataFrame, note: str = "", **side_tables: DataFrame
    ) -> None:
        """Commit `df` as `version` with a short note. Do nothing if that version exists."""
        if version not in self._names:
            name = f"{version:012d}-{uuid.uuid4().hex[:12]}"
            outputs = {
                self._folder(name, side): x
                for side, x in {None: df, **side_tables}.items()
            }
            run_concurrently(
                self._spark,
                *(partial(x.write.parquet, path) for path, x in outputs.items()),
            )
            self._files.create_text(self._marker(name), note)
            self._names[version], self._own_folders[version] = name, list(outputs)

    def read(self, versions: Sequence[int], side: str | None = None) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed under {self._path}.")
        return self._spark.read.parquet(
            *(self._folder(self._names[v], side) for v in versions)
        )

    def note(self, version: int) -> str:
        return self._files.read_text(self._marker(self._names[version]))

    def expire(self, before: int) -> None:
        """Delete versions lower than `before`, but only those written by this instance."""
        for version in [version for version in self._own_folders if version < before]:
            self._files.remove_scratch(self._marker(self._names.pop(version)))
            for folder in self._own_folders.pop(version):
                self._files.remove_scratch(folder)

    def _folder(self, name: str, side: str | None) -> str:
        return f"{self._path}/{side}/{name}" if side else f"{self._path}/{name}"

    def _marker(self, name: str) -> str:
        return f"{self._path}/_committed/{name}"


class IncrementalAggregateTable:
    """A table that aggregates all increments with `fold`. An append processes only its own rows.

    `fold` must preserve the columns and return the same result on partially aggregated input.
    Every `fold_every` increments are compacted into a snapshot, so readers scan few folders. The
    last `keep_versions` snapshots and the increments between them are retained for slow readers.
    Side tables are aggregated by their function in `side_folds`. For a side table without one,
    only the latest increment is meaningful (see `newest`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: AggregateFn,
        fold_every: int = 30,
        keep_versions: int = 2,
        side_folds: Mapping[str, AggregateFn] | None = None,
    ):
        self._increments = NumberedTableLog(spark, f"{path}/increments")
        self._folded = NumberedTableLog(spark, f"{path}/folded")
        self._folds = {None: fold, **(side_folds or {})}
        self._fold_every = fold_every
        self._keep_versions = keep_versions

    def last(self) -> tuple[int, str] | None:
        """Return the version and note of the latest increment, or None if there is none."""
        versions = self._increments.numbers()
        return (versions[-1], self._increments.note(versions[-1])) if versions else None

    def next_number(self) -> int:
        return max(self._increments.numbers(), default=-1) + 1

    def add(
        self, version: int, df: DataFrame, note: str = "", **side_tables: DataFrame
    ) -> None:
        """Append an increment if `version` is above the latest one, then compact if due."""
        if version >= self.next_number():
            self._increments.add(version, df, note, **side_tables)
        if len(pending := self._pending()) >= self._fold_every:
            aggregates = {side: self.read(side) for side in self._folds}
            self._folded.add(pending[-1], aggregates.pop(None), **aggregates)
            oldest_retained = [0, *self._folded.numbers()][-self._keep_versions :][0]
            self._folded.expire(oldest_retained)
            self._increments.expire(oldest_retained)

    def read(self, side: str | None = None) -> DataFrame:
        df = self.unfolded(side)
        return self._folds[side](df) if self._pending() else df

    def unfolded(self, side: str | None = None) -> DataFrame:
        """Return the rows that `read` would aggregate, so callers can filter them first."""
        snapshot_versions = self._folded.numbers()[-1:]
        pending = self._pending()
        if not snapshot_versions:
            return self._increments.read(pending, side)
        base_df = self._folded.read(snapshot_versions, side)
        return (
            base_df.unionByName(self._increments.read(pending, side))
            if pending
            else base_df
        )

    def newest(self, side: str | None = None) -> DataFrame:
        """Return only the rows of the latest increment."""
        return self._increments.read(self._increments.numbers()[-1:], side)

    def after(self, version: int) -> DataFrame:
        """Return the rows of all increments after `version`. Their versions must be consecutive."""
        return self._increments.read(range(version + 1, self.next_number()))

    def _pending(self) -> list[int]:
        snapshot_version = max(self._folded.numbers(), default=-1)
        return [
            version
            for version in self._increments.numbers()
            if version > snapshot_version
        ]
