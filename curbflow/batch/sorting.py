"""Partition rows into tables by outcome in a single pass over the input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbflow.sources.files import FileSystem


def write_by_outcome(df: DataFrame, path: str, outcome_col: str) -> DataFrame:
    """Write `df` partitioned by `outcome_col`, one table per value at `path/<outcome_col>=<value>`.

    The partitions are committed together, so every input row is written exactly once.
    A rerun writes the next generation of `path`.
    Returns all rows read back from storage; filters on `outcome_col` use partition pruning.
    """
    fs = FileSystem(df.sparkSession)
    with fs.next_generation(path) as staging_dir:
        df.write.partitionBy(outcome_col).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(fs.newest(path))
