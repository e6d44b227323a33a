"""Audit how corpus filters overlap and how many rows each removes under every filter order.

Texts are read once and never shuffled. Each row is reduced to a bitmask of the filters it fails,
and masks are counted per `part` before the shuffle. `PackedCounters` then expands those counts into
statistics for every step of every order, so a part's cost is independent of its row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.corpus import prepare_workers, text_or_empty
from curbflow.llm.expressions import short_digest
from curbflow.llm.packed_counters import PackedCounters
from curbflow.operators.frames import union_all
from curbflow.operators.skew import skew_join
from curbflow.session import materialize

# Seven filters have 5,040 permutations, and their 128 packed integers take up to 180 MB.
MAX_FILTERS = 7


def has_few_words(min_words: int) -> Column:
    return size(_words()) < min_words


def is_repetitive(min_distinct_percent: int) -> Column:
    """Check whether the percentage of distinct words (case-sensitive) is below the minimum."""
    num_distinct, num_words = (
        size(x).cast("long") for x in (array_distinct(_words()), _words())
    )
    return 100 * num_distinct < min_distinct_percent * num_words


def has_many_capitals(max_percent: int) -> Column:
    """Check whether more than `max_percent` percent of the code points are A-Z."""
    num_uppercase = regexp_count(text_or_empty(), lit("[A-Z]")).cast("long")
    return 100 * num_uppercase > max_percent * length(text_or_empty()).cast("long")


def contains_any_of(characters: str) -> Column:
    return reduce(or_, map(text_or_empty().contains, characters), lit(False))


def audit_documents(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    copy_filter: str | None = None,
    watched: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run `audit_masks` on documents. Each predicate in `filters` is true for rows that fail it.

    `copy_filter` names an additional deduplication filter, which a row fails if any row with a
    smaller `doc_id` has the same text. `watched` maps output column names to DataFrames of
    `doc_id`s; each column counts the rows with those IDs that a step removes.

    Texts are never truncated. A null text or part is treated as an empty string, and a null filter
    result as a pass. Identical rows are counted separately and are not flagged as duplicates of
    each other. Null IDs are ignored in ID comparisons and never match `watched`. Only the columns
    referenced by the arguments are read. Empty input produces no rows.
    """
    watched, names = watched or {}, list(filters)
    bits = (
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    df = docs.select(
        col("doc_id").cast("long"),
        coalesce(part.cast("string"), lit("")).alias("part"),
        reduce(add, bits, lit(0)).alias("mask"),
        short_digest(text_or_empty()).alias("digest"),
    )
    df = materialize(df if copy_filter else df.drop("digest"))
    if copy_filter:
        df = _with_duplicate_bit(df, len(names))
        names = [*names, copy_filter]
    flags = {name: f"watched_{i}" for i, name in enumerate(watched)}
    if watched:
        df = skew_join(df, _flags_per_id(watched.values(), flags), ["doc_id"], "left")
    return audit_masks(df, names, {name: col(flag) for name, flag in flags.items()})


def audit_masks(
    df: DataFrame, filters: Sequence[str], watched: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute filter statistics from `part` and `mask`, where bit n marks failing `filters[n]`.

    Returns one row per `part`, `filter_order` and 1-based `step`, even when its counts are zero:

    - `kept`: rows remaining after the step.
    - `removed`: rows removed by the step.
    - `redundant`: rows that fail the step's filter but were removed earlier.
    - `unique_fails`: rows that fail only the step's filter.
    - Each name in `watched`: rows removed by the step that match that condition.
    - `shapley`: the filter's `removed`, summed over all orders. Dividing by the number of orders
      gives its Shapley value, its average marginal contribution to the removals.

    `filter` is the step's filter name. `filter_order` concatenates the names if all are single
    characters, and joins them with '>' otherwise.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with different names."
        )
    watched = watched or {}
    count_cols = ["kept", "removed", "redundant", "unique_fails", *watched, "shapley"]
    schema = pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())]
        + [(name, pa.int64()) for name in count_cols]
        + [("filter", pa.string())]
    )
    if len(set(schema.names)) < len(schema):
        raise ValueError("A watched column has the name of one of the audit's own.")
    filters, watched_names = list(filters), list(watched)

    def audit_part(mask_counts: pa.Table) -> pa.Table:
        return pa.table(
            _compute_step_stats(filters, watched_names, mask_counts), schema
        )

    prepare_workers(df.sparkSession)
    counts = array(count("*"), *map(count_if, watched.values()))
    mask_counts = df.groupBy("part", "mask").agg(counts.alias("tallies"))
    return mask_counts.groupBy("part").applyInArrow(
        audit_part, from_arrow_schema(schema)
    )


def _words() -> Column:
    # Splitting on a single literal character is several times faster than on a character class.
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        "\t\n\v\f\r",
        text_or_empty(),
    )
    return array_remove(split(normalized, " "), "")


def _with_duplicate_bit(df: DataFrame, bit: int) -> DataFrame:
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    duplicates = (
        df.groupBy("digest").agg(*id_bounds).where(col("first_id") < col("last_id"))
    )
    joined = skew_join(df, materialize(duplicates.drop("last_id")), ["digest"], "left")
    dup_mask = when(col("doc_id") > col("first_id"), 1 << bit).otherwise(0)
    return materialize(
        joined.select("doc_id", "part", (col("mask") + dup_mask).alias("mask"))
    )


def _flags_per_id(id_dfs: Iterable[DataFrame], flags: Mapping[str, str]) -> DataFrame:
    tagged = (
        ids.select("doc_id", lit(i).alias("list")) for i, ids in enumerate(id_dfs)
    )
    flag_cols = (
        bool_or(col("list") == i).alias(flag) for i, flag in enumerate(flags.values())
    )
    return materialize(union_all(tagged).dropna().groupBy("doc_id").agg(*flag_cols))


_get_packed_counters = cache(PackedCounters)


def _compute_step_stats(
    filters: list[str], watched: list[str], mask_counts: pa.Table
) -> dict:
    counters = _get_packed_counters(len(filters))
    masks = mask_counts["mask"].to_pylist()
    overall, *subsets = (
        counters.totals(masks, counts)
        for counts in zip(*mask_counts["tallies"].to_pylist())
    )
    names = np.array(filters)[counters.orders]
    format_order = ("" if all(len(name) == 1 for name in filters) else ">").join
    steps = {
        "part": pa.repeat(mask_counts["part"][0], names.size),
        "filter_order": np.repeat(
            [format_order(order) for order in names], len(filters)
        ),
        "step": np.tile(np.arange(1, len(filters) + 1), len(names)),
        "filter": names.ravel(),
    }
    watched_removed = {
        name: totals["removed"] for name, totals in zip(watched, subsets)
    }
    return steps | overall | watched_removed
