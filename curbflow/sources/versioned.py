"""A partitioned Parquet table with atomic commits.

A commit writes the affected partitions to a new folder, then publishes a small manifest mapping
every partition to its current folder. Readers start from the latest manifest, so they always see
a consistent snapshot, and a job that fails midway leaves the table unchanged. Nothing is
overwritten, and a writer only deletes its own superseded data. Keep the manifests when cleaning
up old data folders. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, unix_micros, when
from pyspark.sql.types import StringType, StructField, StructType

from curbflow.operators.frames import empty_frame
from curbflow.operators.skew import skew_join
from curbflow.operators.upsert import ACTION_COLUMN, KEPT, upsert
from curbflow.session import configure, materialize, release_materialized
from curbflow.sources.files import FileSystem

_COMMIT = "commit"
# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes the existing rows of the affected partitions and their changes, and returns the new rows.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    commit: str = ""
    schema: dict = field(default_factory=dict)
    commit_by_partition: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    ranges: dict[str, dict[str, list]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSnapshot:
    """A set of table `partitions` as of one commit, with that commit's `note`."""

    note: Mapping
    partitions: Sequence[str]
    _ranges: Mapping[str, Mapping[str, Sequence]]
    _scan: Callable[[Sequence[str]], DataFrame]

    def reaching(
        self, column: str, at_least: float = -inf, at_most: float = inf
    ) -> TableSnapshot:
        """Prune to partitions whose min/max of `column` overlaps the given microsecond range."""

        def overlaps_range(partition: str) -> bool:
            min_value, max_value = self._ranges[partition][column]
            return (
                min_value is not None and max_value >= at_least and min_value <= at_most
            )

        return replace(self, partitions=list(filter(overlaps_range, self.partitions)))

    def read(self) -> DataFrame:
        """Read the snapshot's partitions without opening or listing any others."""
        return self._scan(self.partitions).drop(ACTION_COLUMN, _COMMIT)


class VersionedTable:
    """A versioned table partitioned by a low-cardinality date, integer or path-safe string column.

    The manifest stores per-partition min/max statistics for the timestamp columns in `ranges_of`.
    With `arranged`, the caller guarantees that changes are cheap to read twice and that new rows
    are range-partitioned by `partition_by`. Writes then skip materialization and the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
        ranges_of: Sequence[str] = (),
        arranged: bool = False,
    ):
        self._spark = configure(spark)
        self._files = FileSystem(spark)
        self._data = f"{path}/data"
        self._manifests = f"{path}/_manifests"
        self._partition_by = partition_by
        self._sort_by = list(sort_by)
        self._ranges_of = list(ranges_of)
        self._arranged = arranged
        # For each commit made by this instance, the last version that referenced each partition.
        self._own: dict[str, dict[str, float]] = {}

    def exists(self) -> bool:
        return self._newest().version > 0

    def current(self) -> TableSnapshot | None:
        """Return a snapshot of the latest version, if any. Later commits don't affect it."""
        manifest = self._newest()
        if not manifest.version:
            return None
        partitions = list(manifest.commit_by_partition)
        scan = partial(self._scan, manifest)
        return TableSnapshot(manifest.note, partitions, manifest.ranges, scan)

    def read(self, *, with_action: bool = False) -> DataFrame:
        """Read the current rows, optionally with the action the latest commit applied to each."""
        manifest = self._newest()
        if not manifest.version:
            raise FileNotFoundError(f"No table has been committed under {self._data}.")
        df = self._scan(manifest, list(manifest.commit_by_partition))
        if not with_action:
            return df.drop(ACTION_COLUMN, _COMMIT)
        action = when(col(_COMMIT) == manifest.commit, col(ACTION_COLUMN))
        return df.withColumn(ACTION_COLUMN, coalesce(action, lit(KEPT))).drop(_COMMIT)

    def replace(self, df: DataFrame, note: Mapping | None = None) -> None:
        """Replace the table's contents with `df`. `note` must be small and JSON-serializable."""
        manifest = self._newest()
        self._commit(manifest, df, list(manifest.commit_by_partition), note or {})

    def revise(
        self, changes: DataFrame, merge_fn: MergeFn, note: Mapping | None = None
    ) -> None:
        """Apply `changes` to an existing table, rewriting only the affected partitions."""
        manifest = self._newest()
        changes = changes if self._arranged else materialize(changes)
        affected_partitions = self._partitions_of(changes)
        stored_df = self._scan(manifest, affected_partitions).drop(
            ACTION_COLUMN, _COMMIT
        )
        self._commit(manifest, merge_fn(stored_df, changes), affected_partitions, note)
        if not self._arranged:
            release_materialized(changes)

    def expire(self, keep_versions: int) -> None:
        """Delete data written by this instance that the last `keep_versions` versions don't use."""
        oldest_retained = self._newest().version - max(keep_versions, 1) + 1
        for commit, last_used in list(self._own.items()):
            for name in [
                name for name, version in last_used.items() if version < oldest_retained
            ]:
                self._files.remove_scratch(self._folder(commit, name))
                del last_used[name]
            if not last_used:
                self._files.remove_scratch(self._folder(commit))
                del self._own[commit]

    def merge(
        self, source: DataFrame, keys: Sequence[str], *, keys_can_move: bool = False
    ) -> None:
        """Upsert `source`, which must have one row per key, rewriting only affected partitions.

        Set `keys_can_move` unless the keys determine the partition. This scans the keys of the
        whole table to find the rows to replace.
        """
        manifest = self._newest()
        if not manifest.version:
            self._commit(manifest, upsert(source.limit(0), source, keys), [])
            return
        source = materialize(source)
        affected_df = source.select(*keys, self._partition_by)
        if keys_can_move:
            stored_df = self._scan(manifest, list(manifest.commit_by_partition))
            stored_df = stored_df.select(*keys, self._partition_by)
            affected_df = affected_df.union(
                skew_join(stored_df, source.select(*keys), keys, "semi")
            )
        affected_partitions = self._partitions_of(affected_df)
        target = self._scan(manifest, affected_partitions).drop(ACTION_COLUMN, _COMMIT)
        self._commit(manifest, upsert(target, source, keys), affected_partitions)

    def _manifest_path(self, version: int) -> str:
        return f"{self._manifests}/{version:012d}.json"

    def _newest(self) -> _Manifest:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search avoids listing a stream's many commits.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if version == 0:
            return _Manifest()
        parsed = json.loads(self._files.read_text(self._manifest_path(version)))
        return _Manifest(
            **{f.name: parsed[f.name] for f in fields(_Manifest) if f.name in parsed}
        )

    def _folder(self, commit: str, partition: str | None = None) -> str:
        folder = f"{self._data}/{_COMMIT}={commit}"
        return (
            folder
            if partition is None
            else f"{folder}/{self._partition_by}={partition}"
        )

    def _partition_name(self) -> Column:
        return coalesce(col(self._partition_by).cast("string"), lit(_NULL_PARTITION))

    def _partitions_of(self, df: DataFrame) -> list[str]:
        partitions_df = df.select(self._partition_by).distinct()
        return [
            name for (name,) in partitions_df.select(self._partition_name()).collect()
        ]

    def _scan(self, manifest: _Manifest, partitions: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(
            StructField(_COMMIT, StringType())
        )
        folders = [
            self._folder(manifest.commit_by_partition[name], name)
            for name in partitions
            if name in manifest.commit_by_partition
        ]
        if not folders:
            return empty_frame(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*folders).select(*schema.names)

    def _ranges_in(self, df: DataFrame) -> dict[str, dict[str, list]]:
        micros = {name: unix_micros(name) for name in self._ranges_of}
        bounds = (
            array(F.min(value), F.max(value)).alias(name)
            for name, value in micros.items()
        )
        partition_stats = (
            df.groupBy(self._partition_name()).agg(struct(*bounds)).collect()
        )
        return {partition: ranges.asDict() for partition, ranges in partition_stats}

    def _commit(
        self,
        base: _Manifest,
        df: DataFrame,
        replaced: Sequence[str],
        note: Mapping | None = None,
    ) -> None:
        """Write `df` and publish the next manifest. If `note` is None, keep the previous note."""
        if ACTION_COLUMN not in df.columns:
            df = df.withColumn(ACTION_COLUMN, lit(KEPT))
        version = base.version + 1
        commit = f"v{version}-{uuid.uuid4().hex[:12]}"
        folder = self._folder(commit)
        # Rebalancing coalesces small partitions into fewer files and splits oversized ones.
        balanced_df = df if self._arranged else df.hint("rebalance", self._partition_by)
        sorted_df = balanced_df.sortWithinPartitions(self._partition_by, *self._sort_by)
        sorted_df.write.partitionBy(self._partition_by).parquet(folder)

        prefix = f"{self._partition_by}="
        names = self._files.names_in(folder)
        written = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        unchanged = sorted(base.commit_by_partition.keys() - set(replaced))
        manifest = _Manifest(
            version,
            commit,
            df.schema.jsonValue(),
            {p: base.commit_by_partition[p] for p in unchanged}
            | dict.fromkeys(written, commit),
            dict(base.note if note is None else note),
            {name: base.ranges[name] for name in unchanged if name in base.ranges},
        )
        if self._ranges_of:
            manifest.ranges.update(self._ranges_in(self._scan(manifest, written)))
        self._files.create_text(
            self._manifest_path(version), json.dumps(asdict(manifest))
        )

        self._own[commit] = dict.fromkeys(written, inf)
        for name in replaced:
            if (previous_commit := base.commit_by_partition.get(name)) in self._own:
                self._own[previous_commit][name] = base.version
