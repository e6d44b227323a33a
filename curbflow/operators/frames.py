"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from curbflow.session import shuffle_partitions

_STEPS_PER_CHUNK = 4096


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_present(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching how `groupBy` treats nulls."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def expand_range(
    df: DataFrame, name: str, first: Column, last: Column, step: int
) -> DataFrame:
    """Explode each row over the inclusive range `first` to `last`, by `step`, into column `name`.

    Rows with last < first are dropped. The range is split into chunks and repartitioned first, so
    an outlier date can cause neither a huge array nor a straggler task.
    """
    span = step * _STEPS_PER_CHUNK
    chunk, end = col("_chunk"), col("_last")
    return (
        df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
        .filter(col("_first") <= end)
        .withColumn("_chunk", explode(sequence("_first", end, lit(span))))
        .repartition(shuffle_partitions(df.sparkSession), "_chunk", *df.columns)
        .withColumn(
            name, explode(sequence(chunk, least(chunk + span - 1, end), lit(step)))
        )
        .drop("_first", "_last", "_chunk")
    )
