"""Hot key detection and skew-safe joins.

Sampling only determines how the work is partitioned. Every row is still processed, so results
don't depend on the sample.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from curbflow.operators.frames import join_on
from curbflow.session import shuffle_partitions

# A key with fewer rows than this setting is never split.
MIN_SPLIT_ROWS_KEY = "spark.curbflow.minPieceRows"
_DEFAULT_MIN_SPLIT_ROWS = 20_000

# Approximate maximum number of rows per task for `repartition_by_size`.
MAX_TASK_ROWS_KEY = "spark.curbflow.maxTaskRows"
_DEFAULT_MAX_TASK_ROWS = 250_000

# Maximum uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES_KEY = "spark.curbflow.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16

# Together these cap the sample at about 260,000 narrow rows, regardless of table size.
SAMPLES_PER_SPLIT = 32
_MAX_SPLITS = 8192
_SPLITS_PER_PARTITION = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: colliding keys are just split the same way."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated in-memory size is within the broadcast limit.

    Spark's own estimate uses the on-disk size, which can be tiny for millions of similar rows.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    varlen_cols = [
        col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    varlen_cols += [to_json(name) for name, dtype in df.dtypes if dtype.endswith(">")]
    row_count, *varlen_bytes = df.agg(
        F.count("*"), *(F.sum(octet_length(x)) for x in varlen_cols)
    ).first()
    return (
        row_count * len(df.columns) * _BYTES_PER_FIELD + sum(filter(None, varlen_bytes))
        <= max_bytes
    )


def repartition_by_size(
    df: DataFrame, row_count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the approximate `row_count`.

    Spark's own shuffles use a fixed partition count and coalesce partitions by compressed size,
    so the amount of data each task sorts or hashes would grow with the table.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    if (num_tasks := _required_task_count(spark, row_count)) <= 1:
        return repartition(*keys)
    return repartition(max(num_tasks, shuffle_partitions(spark)), *keys)


def _required_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count / int(spark.conf.get(MAX_TASK_ROWS_KEY, str(_DEFAULT_MAX_TASK_ROWS)))
    )


def sample_for_splits(df: DataFrame) -> list[tuple]:
    """Collect a sample in which `SAMPLES_PER_SPLIT` rows represent one task-sized split.

    Return an empty list if the whole table fits in one task.
    """
    spark = df.sparkSession
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_KEY, str(_DEFAULT_MIN_SPLIT_ROWS))
    )
    row_count = df.count()
    if row_count <= min_split_rows:
        return []
    num_tasks = max(_required_task_count(spark, row_count), shuffle_partitions(spark))
    num_splits = min(num_tasks * _SPLITS_PER_PARTITION, _MAX_SPLITS)
    fraction = min(SAMPLES_PER_SPLIT / max(min_split_rows, row_count / num_splits), 1.0)
    return [tuple(row) for row in df.sample(fraction=fraction, seed=1).collect()]


def estimate_splits_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's split count, or None if no key needs splitting."""
    sample_counts = Counter(
        hash_value for (hash_value,) in sample_for_splits(df.select(key_hash(keys)))
    )
    hashes_by_splits = defaultdict(list)
    for hash_value, count in sample_counts.items():
        if count > SAMPLES_PER_SPLIT:
            hashes_by_splits[
                2 ** math.ceil(math.log2(count / SAMPLES_PER_SPLIT))
            ].append(hash_value)
    if not hashes_by_splits:
        return None
    cases = [
        when(key_hash(keys).isin(hashes), splits)
        for splits, hashes in hashes_by_splits.items()
    ]
    return coalesce(*cases, lit(1))


def salt_join_sides(
    skewed_df: DataFrame, other_df: DataFrame, num_splits: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side into `num_splits` buckets and replicate the other side to each one."""
    # The salt must be deterministic so a retried task sends every row to the same partition.
    hashable_cols = (
        column for column, dtype in skewed_df.dtypes if "map<" not in dtype
    )
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    return (
        skewed_df.withColumn(salt_col, pmod(row_hash, num_splits).cast("int")),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_splits - 1))),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Join like `join_on`, handling skewed keys in `left`. `how` is inner, left, semi or anti.

    A small `right` is broadcast. Otherwise the hot keys of `left` are salted across several
    tasks, as are those of `right` in a `many_to_many` inner join. The inputs are scanned first
    for sizing, so they should be cheap to read: table scans or results of `materialize`.
    """
    if many_to_many and how != "inner":
        raise ValueError("Only an inner join can salt both sides.")
    if fits_broadcast(right):
        return join_on(left, broadcast(right), keys, how)
    left_splits = estimate_splits_per_key(left, keys)
    right_splits = estimate_splits_per_key(right, keys) if many_to_many else None
    salt_cols = []
    if left_splits is not None:
        left, right = salt_join_sides(left, right, left_splits, "_left_salt")
        salt_cols.append("_left_salt")
    if right_splits is not None:
        right, left = salt_join_sides(right, left, right_splits, "_right_salt")
        salt_cols.append("_right_salt")
    return join_on(left, right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)
