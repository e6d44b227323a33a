"""Erase passenger ids from every table while preserving all rows and metric values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_count,
    regexp_replace,
    rlike,
)

from curbflow.operators.frames import union_all
from curbflow.operators.mentions import PATTERN_COLUMN, IdMatcher
from curbflow.session import run_concurrently
from curbflow.sources.files import FileSystem
from curbflow.sources.tables import table_path

MASK = "ERASED"


class SearchColumns(NamedTuple):
    """A table's text column to search for ids, and the columns that identify each row."""

    text: str
    row_id: str | None = None
    row_ref: str | None = None


SEARCH_COLUMNS = {
    "trips": SearchColumns("passenger_id", "offset_id", "trip_id"),
    "trip_history": SearchColumns("passenger_id", row_ref="trip_id"),
    "trip_messages": SearchColumns("payload", "offset_id"),
    "metric_lines": SearchColumns("line", "line_no", "object_key"),
    "lookup_requests": SearchColumns("entity_id", "request_id"),
}


def erase_ids(
    tables: Mapping[str, DataFrame], ids: DataFrame, folder: str
) -> DataFrame:
    """Write full copies of all tables with `ids` masked, validate them, and commit them as the next
    generation of `folder`. The originals and earlier generations must be deleted separately.

    Returns a change log with each modified row's location, masked text and number of `mentions`.
    """
    spark, matcher = ids.sparkSession, IdMatcher(ids)
    if not matcher.folded.filter(col("id") == MASK.lower()).isEmpty():
        raise ValueError(f"{MASK!r} can't be erased.")

    def write_masked(name: str, staging_dir: str) -> DataFrame:
        text_col = SEARCH_COLUMNS[name].text
        path = table_path(staging_dir, name)
        df = matcher.with_pattern(tables[name], text_col)
        df.withColumn(text_col, _mask_ids(text_col)).drop(PATTERN_COLUMN).write.parquet(
            path
        )
        written = matcher.with_pattern(
            spark.read.parquet(path).select(text_col), text_col
        )
        checks = count("*"), count_if(rlike(text_col, PATTERN_COLUMN))
        if tuple(written.agg(*checks).first()) != (tables[name].count(), 0):
            raise RuntimeError(
                f"The erased copy of {name} lacks rows or still has a mention."
            )
        return _build_change_log(df, name)

    with FileSystem(spark).next_generation(folder) as staging_dir:
        return union_all(
            run_concurrently(
                spark, *(partial(write_masked, name, staging_dir) for name in tables)
            )
        )


def _mask_ids(text_col: str) -> Column:
    return coalesce(regexp_replace(text_col, col(PATTERN_COLUMN), MASK), text_col)


def _build_change_log(df: DataFrame, table_name: str) -> DataFrame:
    text_col, row_id_col, row_ref_col = SEARCH_COLUMNS[table_name]
    return df.filter(rlike(text_col, PATTERN_COLUMN)).select(
        lit(table_name).alias("source_table"),
        (col(row_id_col) if row_id_col else lit(None)).cast("long").alias("row_id"),
        (col(row_ref_col) if row_ref_col else lit(None))
        .cast("string")
        .alias("row_ref"),
        _mask_ids(text_col).alias("new_text"),
        regexp_count(text_col, PATTERN_COLUMN).cast("long").alias("mentions"),
    )
