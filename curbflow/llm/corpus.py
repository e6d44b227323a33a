"""Corpus table schemas and shared helpers for reading and annotating documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from curbflow.session import configure, ship_library
from curbflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]

# State shared between tasks of the same stage within a Python worker.
worker_cache: dict[str, object] = {}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` (as UTF-8 bytes) to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and default the session's Arrow batch size to 8 MB."""
    ship_library(configure(spark))
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query ends instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def map_batches(
    df: DataFrame,
    work: Callable[[Batches], Batches],
    schema: StructType | str,
    keeps_cache: bool = False,
) -> DataFrame:
    """Apply `work` with `mapInArrow`.

    Python workers are reused, so each task first clears `worker_cache` unless `keeps_cache` is set.
    """
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(_run_task, work, keeps_cache), schema)


def _run_task(
    work: Callable[[Batches], Batches], keeps_cache: bool, batches: Batches
) -> Batches:
    if not keeps_cache:
        worker_cache.clear()
    yield from work(batches)
    pa.default_memory_pool().release_unused()
