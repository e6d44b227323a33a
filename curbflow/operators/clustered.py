"""Range clustering of large tables, and key lookups that use it for data skipping."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    left,
    lit,
    xxhash64,
)

from curbflow.operators.skew import skew_join

_MAX_PREFIXES = 64
_PREFIX_LENGTHS = (0, 2, 4, 6, 8, 12, 16, 24)


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by `keys`, so each file's statistics cover a narrow key range."""
    # The row hash lets a hot key span several files.
    return df.repartitionByRange(*keys, xxhash64(*df.columns)).sortWithinPartitions(
        *keys
    )


def filter_by_ids(df: DataFrame, lookup_ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose string `key` appears in `lookup_ids`. Nulls never match."""
    ids = lookup_ids.select(key).dropna()
    return skew_join(filter_by_id_prefixes(df, ids, key), ids, [key], "semi")


def filter_by_id_prefixes(df: DataFrame, lookup_ids: DataFrame, key: str) -> DataFrame:
    """Return a superset of the `filter_by_ids` result without shuffling `df`.

    A few dozen prefixes covering the lookup ids are pushed down to the scan. If ids increase over
    time and `df` is clustered on them with `cluster_by`, the scan reads only recent files and the
    files containing any older lookup ids.
    """
    ids = lookup_ids.select(key).dropna()
    lengths = ids.withColumn("length", explode(lit(list(_PREFIX_LENGTHS))))
    counts = lengths.groupBy("length").agg(approx_count_distinct(left(key, "length")))
    prefix_length = max(
        (n for n, count in counts.collect() if count <= _MAX_PREFIXES), default=0
    )
    prefixes = ids.select(left(key, lit(prefix_length))).distinct().collect()
    matches_prefix = reduce(
        or_, (col(key).startswith(x) for (x,) in prefixes), lit(False)
    )
    return df.filter(matches_prefix)
