"""Readers for the input tables, each a Parquet file or folder in a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from curbflow import schemas
from curbflow.session import configure
from curbflow.sources.files import FileSystem

SCHEMAS = {
    "trips": schemas.DELIVERED_TRIP_SCHEMA,
    "trip_messages": schemas.MESSAGE_SCHEMA,
    "trip_history": schemas.HISTORY_EXPORT_SCHEMA,
    "metric_lines": schemas.METRIC_LINE_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "locations": schemas.LOCATION_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when a table is missing a declared column or stores it with a different type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timestamps without a time zone are UTC."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that accepts files regardless of their age.

    With the default `maxFileAge`, Spark skips files over a week older than the latest it has seen.
    """
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    reader = file_stream_reader(spark, max_files_per_batch).schema(schema)
    if FileSystem(spark).is_file(path):
        # A file stream source requires a directory or glob, so express a single file as a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return reader.parquet(path)


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail fast on schema drift, since missing columns would otherwise silently read as null."""
    actual_types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in spark.read.parquet(table_path(data_dir, name)).schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
