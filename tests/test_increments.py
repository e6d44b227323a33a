"""Tests for incremental aggregation with out-of-order, overlapping, duplicate or late batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import format_string

from curbflow.batch import upkeep
from curbflow.jobs import reports
from curbflow.jobs.expected import expected_sql
from curbflow.operators.clustered import cluster_by, filter_by_ids
from curbflow.sources.files import FileSystem
from curbflow.sources.receipts import RECEIPTS, unmerged
from curbflow.sources.tables import read_table
from tests.support import (
    at,
    diff_tables,
    run_sql,
    sample_data_dir,
    trips_frame,
    collect_sorted_tuples,
    write_tables,
)


def make_offsets_table(spark, path: Path):
    """Create a summary table that stores the merged offsets without aggregating them."""
    return upkeep.summary_table(spark, str(path), lambda df: df)


def add_offsets(spark, table, *offsets: int, days: int = 0) -> None:
    trips = [
        {"offset_id": offset, "arrived_at": at("12:00", days)} for offset in offsets
    ]
    upkeep.merge_new_deliveries(
        trips_frame(spark, trips), table, lambda df: df.select("offset_id")
    )


@pytest.mark.parametrize("job", [reports.approx_weekly_reach])
def test_batches_split_by_offset_match_full_run(spark, tmp_path, job):
    data_dir = sample_data_dir("sf0.001")
    for parity in (1, 0):
        trips = run_sql(
            data_dir, f"FROM trips WHERE offset_id % 2 = {parity}"
        ).to_pylist()
        batch_dir = write_tables(tmp_path / f"half{parity}", trips=trips)
        result_df = job(spark, batch_dir, output_dir=str(tmp_path / "out"))
    assert diff_tables(result_df, job(spark, data_dir)) == ""


def test_receipts_use_one_bit_per_offset_across_int64_range(spark, tmp_path):
    table = make_offsets_table(spark, tmp_path)
    edge_case_offsets = [-(2**63), -65, -1, 2**48, 2**63 - 1]
    add_offsets(spark, table, 0, 63, *edge_case_offsets[1:])
    add_offsets(spark, table, *range(128), *edge_case_offsets)
    assert collect_sorted_tuples(table.read()) == [
        (offset,) for offset in sorted([*range(128), *edge_case_offsets])
    ]
    assert table.read(RECEIPTS).count() == 2 + len(edge_case_offsets)


def test_failure_before_commit_does_not_mark_offsets_as_merged(
    spark, tmp_path, monkeypatch
):
    add_offsets(spark, make_offsets_table(spark, tmp_path), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "create_text", lambda *_: 1 / 0)
        add_offsets(spark, make_offsets_table(spark, tmp_path), 2)
    add_offsets(spark, make_offsets_table(spark, tmp_path), 1, 2)
    assert collect_sorted_tuples(make_offsets_table(spark, tmp_path).read()) == [
        (1,),
        (2,),
    ]


def test_predicate_pushdown_skips_merged_dates(spark, tmp_path, capsys):
    trips = read_table(spark, sample_data_dir("sf0.001"), "trips")
    table = make_offsets_table(spark, tmp_path)
    upkeep.merge_new_deliveries(
        trips.filter("day(arrived_at) < 15"), table, lambda df: df.select("offset_id")
    )
    with unmerged(trips, table) as pending:
        pending.rows.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(arrived_at,2025-03-15" in plan and "Join" not in plan


def test_filter_by_ids_skips_files_between_recent_ids_and_outlier(spark, tmp_path):
    def make_ids(*bounds: int):
        return spark.range(*bounds).select(format_string("T%010d", "id").alias("id"))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cluster_by(make_ids(800_000), "id").write.parquet(f"{tmp_path}/stored")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Corrupt the first page of each middle file so the scan must skip it using footer statistics.
    for path in sorted(tmp_path.glob("stored/part-*"))[2:6]:
        path.write_bytes(b"PAR1" + b"\xff" * 200 + path.read_bytes()[204:])
        path.with_name(f".{path.name}.crc").unlink()
    lookup_ids = make_ids(799_000, 801_000).union(make_ids(5, 6))
    assert (
        filter_by_ids(
            spark.read.parquet(f"{tmp_path}/stored"), lookup_ids, "id"
        ).count()
        == 1001
    )
