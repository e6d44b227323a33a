"""Deduplication to the latest row per key, and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus any `aggregates` over that key's rows.

    Partial aggregation deduplicates keys before the shuffle. Every column of the retained row is
    shuffled, so select only the columns you need first.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest_row = F.max(struct(*order, *other_columns)).alias("_winner")
    # Structs use sort-based aggregation. Ids share long prefixes, so a leading hash sorts faster.
    grouped = rows.groupBy(xxhash64(*keys), *keys).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in column `position`.

    Spark applies the limit before and after the shuffle (`WindowGroupLimit` in the plan), so a
    large group is never shuffled to a single task in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)
