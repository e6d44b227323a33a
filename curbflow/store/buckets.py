"""Discover new metric files in a bucket and read them incrementally."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    split_part,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from curbflow import schemas
from curbflow.operators.frames import empty_frame
from curbflow.operators.skew import skew_join
from curbflow.schemas import MetricTable
from curbflow.session import configure
from curbflow.sources import metric_folders
from curbflow.sources.files import FileSystem
from curbflow.sources.metric_folders import COMMIT_LOG, PART_PREFIX, is_table_part_file

# The key includes the modification time, so an overwritten file is treated as a new file.
FILE_KEY_COLUMNS = ["object_key", "modified_at"]

_LISTING = schemas.struct_of(
    object_key=schemas.TEXT, modified_at=schemas.TIME, position=schemas.LONG
)
_LOG_ENTRY = pa.schema(
    {"path": pa.string(), "modificationTime": pa.int64(), "batch": pa.int64()}
)


class FileListing(NamedTuple):
    """Listed `files`, each with `FILE_KEY_COLUMNS` and the `position` reached by ingesting it.

    A previously listed file can only reappear if it matches the `may_recur` predicate.
    """

    files: DataFrame
    may_recur: Column


class Bucket(Protocol):
    spark: SparkSession

    def generation(self, table: MetricTable) -> str:
        """Return the table's current folder name. A new name invalidates all earlier files."""

    def has_files(self, table: MetricTable) -> bool: ...

    def listing(
        self, table: MetricTable, position: int | None, thorough: bool
    ) -> FileListing:
        """List the completed part files that arrived after `position`, and possibly older ones.

        A `thorough` listing also finds late-arriving files with backdated modification times.
        """

    def lines(
        self, table: MetricTable, files: DataFrame | None, numbered: bool
    ) -> DataFrame:
        """Read the lines of the listed `files` (all if None), with a `line_no` if `numbered`."""


@dataclass(frozen=True)
class FolderBucket:
    """The metric folders under `root`, whether written by streams, backfills or other systems."""

    spark: SparkSession
    root: str

    def generation(self, table: MetricTable) -> str:
        return self._folder(table).rpartition("/")[2]

    def has_files(self, table: MetricTable) -> bool:
        return metric_folders.has_committed_part_files(self.spark, self.root, table)

    def listing(
        self, table: MetricTable, position: int | None, thorough: bool
    ) -> FileListing:
        """List the table's part files.

        For a streaming sink, read the commit log instead and use its batch ids as positions.
        """
        folder = self._folder(table)
        fs = FileSystem(configure(self.spark))
        if fs.exists(f"{folder}/{COMMIT_LOG}"):
            return self._logged(table, f"{folder}/{COMMIT_LOG}", position)
        if not fs.exists(folder):
            return FileListing(empty_frame(self.spark, _LISTING), lit(False))
        # The binaryFile source doesn't open any file unless its content column is selected.
        files = self.spark.read.format("binaryFile").load(
            folder, pathGlobFilter=f"{PART_PREFIX}*", recursiveFileLookup=True
        )
        files = files.filter(
            split_part("path", lit("/"), lit(-2)) == self.generation(table)
        )
        return FileListing(
            _to_listing_rows(files, table, col("modificationTime"), lit(None)),
            lit(True),
        )

    def lines(
        self, table: MetricTable, files: DataFrame | None, numbered: bool
    ) -> DataFrame:
        if files is None:
            return metric_folders.read_lines(
                self.spark, self.root, [table], numbered=numbered
            )
        # Collecting is acceptable: Spark needs the file names on the driver to plan any scan.
        names = [
            key.rpartition("/")[2] for (key,) in files.select("object_key").collect()
        ]
        return metric_folders.read_part_files(
            self.spark, self.root, table, names, numbered
        )

    def _folder(self, table: MetricTable) -> str:
        return metric_folders.current_folder(self.spark, self.root, table)

    def _logged(
        self, table: MetricTable, log_dir: str, position: int | None
    ) -> FileListing:
        """Build a file listing from a streaming sink's commit log.

        The log has one file per batch, and periodic `.compact` files include all earlier entries.
        Spark's readers reject these files as input, and Spark itself loads the entire log on the
        driver, whereas this method reads only the most recent files.
        """
        fs = FileSystem(self.spark)
        matches = (
            re.fullmatch(r"(\d+)(\.compact)?", name) for name in fs.names_in(log_dir)
        )
        names = {int(match[1]): match[0] for match in matches if match}
        # If the log ends before `position`, it has been reset, so read it from the beginning.
        start = (
            position + 1
            if position is not None and position <= max(names, default=-1)
            else 0
        )
        compact_ids = [
            n for n, name in names.items() if n >= start and name.endswith(".compact")
        ]
        entries = [
            json.loads(line) | {"batch": batch_id}
            for batch_id, name in names.items()
            if batch_id >= max(compact_ids, default=start)
            for line in fs.read_text(f"{log_dir}/{name}").splitlines()[1:]
        ]
        log_df = self.spark.createDataFrame(pa.Table.from_pylist(entries, _LOG_ENTRY))
        files = _to_listing_rows(
            log_df, table, timestamp_millis("modificationTime"), col("batch")
        )
        return FileListing(files, lit(bool(compact_ids) or not start))


@dataclass(frozen=True)
class InventoryBucket:
    """A bucket backed by a `schemas.METRIC_LINE_SCHEMA` table. Positions are modification times."""

    all_lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.all_lines.sparkSession

    def generation(self, table: MetricTable) -> str:
        return table.folder

    def has_files(self, table: MetricTable) -> bool:
        return not self.all_lines.filter(is_table_part_file(table)).isEmpty()

    def listing(
        self, table: MetricTable, position: int | None, thorough: bool
    ) -> FileListing:
        is_recent = lit(True)
        if position is not None and not thorough:
            is_recent = col("modified_at") >= timestamp_micros(lit(position))
        files = (
            self.all_lines.filter(is_table_part_file(table) & is_recent)
            .select(FILE_KEY_COLUMNS)
            .distinct()
        )
        return FileListing(
            files.withColumn("position", unix_micros("modified_at")), is_recent
        )

    def lines(
        self, table: MetricTable, files: DataFrame | None, numbered: bool
    ) -> DataFrame:
        lines = self.all_lines.filter(is_table_part_file(table))
        if files is None:
            return lines
        bounds = files.agg(F.min("position"), F.max("position")).first()
        start_time, end_time = (
            timestamp_micros(lit(bound).cast("long")) for bound in bounds
        )
        lines_in_range = lines.filter(col("modified_at").between(start_time, end_time))
        return skew_join(
            lines_in_range, files.select(FILE_KEY_COLUMNS), FILE_KEY_COLUMNS, "semi"
        )


def _to_listing_rows(
    files: DataFrame, table: MetricTable, modified_at: Column, position: Column
) -> DataFrame:
    object_key = concat(lit(f"{table.folder}/"), substring_index("path", "/", -1))
    return files.select(object_key, modified_at, position.cast("long")).toDF(
        *_LISTING.names
    )
