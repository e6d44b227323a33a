"""Read and write the folders of JSON Lines part files used to store and serve metrics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, regexp_replace, split
from pyspark.sql.types import StructType

from curbflow import schemas
from curbflow.functions.times import STORED_TIME_FORMAT
from curbflow.operators.frames import empty_frame, union_all
from curbflow.session import configure
from curbflow.sources.files import FileSystem

PART_PREFIX = "part-"

_TIMESTAMP_OPTIONS = {"timestampFormat": STORED_TIME_FORMAT, "timeZone": "UTC"}
LINE_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
WRITE_OPTIONS = {**LINE_OPTIONS, "maxRecordsPerFile": "250000"}

# A streaming file sink logs its committed files here. Spark's readers then ignore unlisted files.
COMMIT_LOG = "_spark_metadata"


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by this library, skipping uncommitted files."""
    reader = configure(spark).read.schema(schema).options(**_TIMESTAMP_OPTIONS)
    return reader.option("pathGlobFilter", f"{PART_PREFIX}*").json(folder)


def read_metrics(
    spark: SparkSession, root: str, table: schemas.MetricTable
) -> DataFrame:
    """Read one of the metric tables under `root` using `read_folder`."""
    return read_folder(spark, current_folder(spark, root, table), table.schema)


def publish_folder(df: DataFrame, folder: str) -> None:
    """Write `df` as the folder's next generation, unless it already holds exactly these rows."""
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession)
    if fs.exists(f"{folder}/{COMMIT_LOG}"):
        raise ValueError(
            f"A stream writes to {folder}, so its readers would miss added files."
        )
    if fs.exists(folder):
        stored_df = read_folder(spark, fs.newest(folder), df.schema)
        signed_df = df.withColumn("_sign", lit(1)).union(
            stored_df.withColumn("_sign", lit(-1))
        )
        diff_df = signed_df.groupBy(*df.columns).agg(F.sum("_sign").alias("_sign"))
        if not diff_df.filter("_sign != 0").count():
            return
    with fs.next_generation(folder) as staging_path:
        df.write.options(**WRITE_OPTIONS).json(staging_path)


def read_lines(
    spark: SparkSession,
    root: str,
    tables: Sequence[schemas.MetricTable] = schemas.METRIC_TABLES,
    *,
    numbered: bool = True,
) -> DataFrame:
    """Read the part files under `root`, from any writer, as `schemas.METRIC_LINE_SCHEMA` rows.

    Line numbering requires reading each file whole. Lookups don't need line numbers, and
    `numbered=False` lets Spark split large files.
    """
    fs = FileSystem(configure(spark))
    existing_tables = [table for table in tables if fs.exists(f"{root}/{table.folder}")]
    if not existing_tables:
        return empty_frame(spark, schemas.METRIC_LINE_SCHEMA)
    folders = {table: current_folder(spark, root, table) for table in existing_tables}
    return union_all(
        _read_metric_lines(spark, [path], path, table, numbered)
        for table, path in folders.items()
    )


def read_part_files(
    spark: SparkSession,
    root: str,
    table: schemas.MetricTable,
    names: Sequence[str],
    numbered: bool,
) -> DataFrame:
    """Read only the named files in a table's folder, in the same format as `read_lines`."""
    if not names:
        return empty_frame(spark, schemas.METRIC_LINE_SCHEMA)
    folder = current_folder(configure(spark), root, table)
    escaped = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in names)
    return _read_metric_lines(
        spark, [f"{folder}/{name}" for name in escaped], folder, table, numbered
    )


def has_committed_part_files(
    spark: SparkSession, root: str, table: schemas.MetricTable
) -> bool:
    """Return whether a table's folder contains any committed part file, even an empty one."""
    if not FileSystem(spark).exists(f"{root}/{table.folder}"):
        return False
    folder = current_folder(spark, root, table)
    parent_names = (
        path.split("/")[-2] for path in _scan_part_files(spark, [folder]).inputFiles()
    )
    return folder.rpartition("/")[2] in parent_names


def current_folder(spark: SparkSession, root: str, table: schemas.MetricTable) -> str:
    """Return the path of the latest generation of a table's folder."""
    return FileSystem(spark).newest(f"{root}/{table.folder}")


def _scan_part_files(
    spark: SparkSession, paths: list[str], whole: bool = False
) -> DataFrame:
    # Recursive lookup disables partition discovery, so subfolders aren't treated as partitions.
    return spark.read.text(
        paths,
        wholetext=whole,
        pathGlobFilter=f"{PART_PREFIX}*",
        recursiveFileLookup=True,
    )


def _read_metric_lines(
    spark: SparkSession,
    paths: list[str],
    folder: str,
    table: schemas.MetricTable,
    numbered: bool,
) -> DataFrame:
    text_df = _scan_part_files(spark, paths, whole=numbered)
    is_in_folder = col("_metadata.file_path").endswith(
        concat(lit(f"/{folder.rpartition('/')[2]}/"), col("_metadata.file_name"))
    )
    text_df = text_df.filter(is_in_folder).select(
        concat(lit(f"{table.folder}/"), "_metadata.file_name").alias("object_key"),
        col("_metadata.file_modification_time").alias("modified_at"),
        "value",
    )
    if numbered:
        lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
        text_df = text_df.select("*", posexplode(lines).alias("position", "line"))
    else:
        text_df = text_df.withColumns({"position": lit(None), "line": col("value")})
    line_no = (col("position").cast("long") + 1).alias("line_no")
    return text_df.select("object_key", line_no, "modified_at", "line")


def is_table_part_file(table: schemas.MetricTable) -> Column:
    """Return a predicate that matches lines from the table's completed part files."""
    return col("object_key").startswith(f"{table.folder}/{PART_PREFIX}")
