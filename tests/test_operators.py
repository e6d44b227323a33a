"""Test the skew-resistant operators against naive equivalents and check partition balance."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from curbflow import schemas
from curbflow.functions.times import DAY, WINDOW
from curbflow.operators.frames import expand_range, join_on
from curbflow.operators.ordered import (
    OrderedScan,
    max_before,
    min_after,
    sum_before,
    sum_overall,
)
from curbflow.operators.quantiles import exact_quantiles
from curbflow.operators.skew import (
    fits_broadcast,
    estimate_splits_per_key,
    salt_join_sides,
    skew_join,
)
from curbflow.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialize,
    release_materialized,
    short_lived,
    new_work_dir,
)
from curbflow.sources.files import FileSystem
from tests.support import diff_tables, frame, collect_sorted_tuples

ROW_SCHEMA = schemas.struct_of(
    key=schemas.TEXT, time=schemas.INT, id=schemas.LONG, value=schemas.LONG
)


def skewed_rows(seed: int, count: int) -> list[dict]:
    """Generate rows with two hot keys (one null); about a third share the same time value."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            "time": rng.choice([5, rng.randrange(-20, 20), rng.randrange(100)]),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for row_id in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("split", [True, False], ids=["split", "whole"])
def test_ordered_scan_matches_window_functions(spark, request, keys, split):
    if split:
        request.getfixturevalue("small_pieces")
    df = frame(spark, ROW_SCHEMA, skewed_rows(1, 3000))
    scan = OrderedScan.of(df, keys, ["time", "id"])
    scan = scan.add(
        before=sum_before("value"), overall=sum_overall("value"), low=min_after("value")
    )
    window = Window.partitionBy(*keys)
    preceding = window.orderBy("time", "id").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy("time", "id").rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.withColumns(
        {
            "before": coalesce(F.sum("value").over(preceding), lit(0)),
            "overall": F.sum("value").over(window),
            "low": F.min("value").over(following),
        }
    ).withColumn("record", F.max("before").over(preceding))
    assert diff_tables(scan.add(record=max_before("before")).rows(), expected_df) == ""


def test_ordered_scan_splits_hot_key_across_partitions(spark):
    size = 600_000
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(size).select("id", key.alias("key"), lit(7).alias("time"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scan = OrderedScan.of(df, ["key"], ["time", "id"]).add(rank=sum_before(lit(1)))
        hot_key_df = (
            scan.rows().withColumn("task", spark_partition_id()).filter("key = -1")
        )
        partition_stats = collect_sorted_tuples(
            hot_key_df.groupBy("task").agg(F.count("*"), F.max("rank"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(rank for *_, rank in partition_stats) == size // 3 - 1
    assert max(count for _, count, _ in partition_stats) < size / 3 / 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, small_pieces, how):
    left_df = frame(spark, ROW_SCHEMA, skewed_rows(2, 900))
    right_df = frame(spark, ROW_SCHEMA, skewed_rows(3, 30)).select(
        "key", col("id").alias("other")
    )
    joined_df = skew_join(left_df, right_df, ["key"], how, many_to_many=how == "inner")
    assert diff_tables(joined_df, join_on(left_df, right_df, ["key"], how)) == ""


def test_large_highly_compressed_table_is_not_broadcast(spark, capsys):
    small_df = materialize(spark.range(10).select(lit("key").alias("key")))
    duplicates_df = materialize(spark.range(3_000_000).select(lit("key").alias("key")))
    long_text_df = materialize(
        spark.range(400).select(repeat(lit("x"), 100_000).alias("key"))
    )
    assert [fits_broadcast(df) for df in (small_df, duplicates_df, long_text_df)] == [
        True,
        False,
        False,
    ]
    skew_join(small_df, duplicates_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_salting_evenly_splits_only_hot_keys(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )
    salted_df, _ = salt_join_sides(df, df, estimate_splits_per_key(df, ["key"]), "salt")
    salt_counts_df = salted_df.groupBy("key", "salt").count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 40_000
    assert salt_counts_df.filter("key IS NOT NULL AND salt > 0").isEmpty()


def test_exact_quantiles_use_nearest_rank_method(spark, small_pieces):
    rows = [row for row in skewed_rows(4, 2000) if row["value"] is not None]
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "high": Fraction(1),
    }
    quantiles_df = exact_quantiles(
        frame(spark, ROW_SCHEMA, rows), ["key"], "value", probabilities
    )
    for key, count, *actual in collect_sorted_tuples(quantiles_df):
        values = sorted(row["value"] for row in rows if row["key"] == key)
        assert count == len(values)
        assert actual == [
            values[math.ceil(q * count) - 1] for q in probabilities.values()
        ]


def test_expand_range_handles_multi_chunk_and_empty_ranges(spark):
    bounds_df = spark.createDataFrame(
        [(-7, 30_000), (5, 4), (None, 9), (2, 2)], "first long, last long"
    )
    steps = collect_sorted_tuples(
        expand_range(bounds_df, "step", col("first"), col("last"), 3), "first", "step"
    )
    assert steps == [(-7, step) for step in range(-7, 30_001, 3)] + [(2, 2)]


def test_expand_range_distributes_large_range_across_all_partitions(spark):
    steps_df = expand_range(
        spark.range(1), "step", lit(0), lit(100 * 365 * DAY), WINDOW
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            steps_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_release_deletes_files_only_for_the_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3))
    paths = materialized_df.inputFiles()
    release_materialized(materialized_df.select("id"), spark.read.parquet(*paths))
    assert materialized_df.count() == 3
    release_materialized(materialized_df)
    assert not any(map(FileSystem(spark).exists, paths))


def test_short_lived_deletes_only_scratch_data_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        paths = scoped_df.inputFiles()
        assert scoped_df.count() == 3
    assert paths and not any(map(FileSystem(spark).exists, paths))
    assert outer_df.count() == 3


def test_scratch_data_is_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_work_dir(spark, "test").startswith(checkpoint_dir.rstrip("/"))
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_ordered_scan_partition_size_stays_bounded_as_input_grows(
    spark, small_tasks, size
):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(size).select("id", key.alias("key"))
    scanned_df = OrderedScan.of(df, ["key"], ["id"]).add(rank=sum_before(lit(1))).rows()
    result_df = materialize(scanned_df.withColumn("task", spark_partition_id()))
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(result_df.groupBy("task").count())
        )
        < 3 * small_tasks
    )
    expected_rank = row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert (
        result_df.withColumn("expected", expected_rank)
        .filter("rank != expected")
        .isEmpty()
    )
