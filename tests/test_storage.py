"""Tests for the stored output of batch jobs, including idempotency and failure handling."""

from __future__ import annotations

import inspect
import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from curbflow import schemas
from curbflow.batch import upkeep
from curbflow.jobs import all_jobs, feed, history
from curbflow.jobs.expected import expected_sql
from curbflow.plans.lookups import Lookup
from curbflow.plans.stored_metrics import get_latest_rows
from curbflow.schemas import DRIVER_METRICS
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.sources.metric_folders import publish_folder, read_lines
from curbflow.sources.tables import SchemaMismatchError, read_table
from curbflow.sources.versioned import VersionedTable
from curbflow.store.intake import metric_table
from tests.support import (
    FINITE_MEASURES,
    at,
    diff_tables,
    frame,
    collect_dicts,
    run_sql,
    trips_frame,
    collect_sorted_tuples,
    write_tables,
)

ITEM_SCHEMA = schemas.struct_of(key=schemas.TEXT, value=schemas.INT, part=schemas.INT)


def items(spark, *rows):
    return frame(
        spark, ITEM_SCHEMA, (dict(zip(ITEM_SCHEMA.names, row)) for row in rows)
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "table"), "part")
    table.replace(
        items(
            spark, ("a", 1, 1), ("a", 2, 1), (None, 3, None), ("b", 4, 2), ("c", 5, 3)
        )
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = [path for path in table.read().inputFiles() if "part=2" in path]
    table.merge(items(spark, ("a", 6, 1), (None, 7, None), ("d", 8, 4)), ["key"])
    assert collect_sorted_tuples(table.read(with_action=True)) == [
        (None, 7, None, "updated"),
        ("a", 6, 1, "updated"),
        ("b", 4, 2, "kept"),
        ("c", 5, 3, "kept"),
        ("d", 8, 4, "inserted"),
    ]
    assert unaffected_files and set(unaffected_files) <= set(table.read().inputFiles())


def test_merge_can_move_key_and_leave_old_partition_empty(spark, table):
    table.merge(items(spark, ("d", 8, 4)), ["key"])
    table.merge(items(spark, ("c", 9, 2)), ["key"], keys_can_move=True)
    assert collect_sorted_tuples(table.read(with_action=True).filter("key > 'a'")) == [
        ("b", 4, 2, "kept"),
        ("c", 9, 2, "updated"),
        ("d", 8, 4, "kept"),
    ]


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, table):
    snapshot_df = table.read()
    original_rows = collect_sorted_tuples(table.read())
    failing_expr = when(col("key") == "b", raise_error(lit("made to fail"))).otherwise(
        0
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert collect_sorted_tuples(table.read()) == original_rows
    table.replace(items(spark, ("z", 0, 9)))
    assert collect_sorted_tuples(
        snapshot_df
    ) == original_rows and collect_sorted_tuples(table.read()) == [("z", 0, 9)]


def test_second_concurrent_commit_from_same_version_fails(
    spark, table, tmp_path, monkeypatch
):
    def upsert_with_concurrent_commit(target, source, keys):
        VersionedTable(spark, str(tmp_path / "table"), "part").replace(
            items(spark, ("z", 0, 9))
        )
        return source

    monkeypatch.setattr(
        "curbflow.sources.versioned.upsert", upsert_with_concurrent_commit
    )
    with pytest.raises(FileExistsError):
        table.merge(items(spark, ("y", 0, 1)), ["key"])
    assert collect_sorted_tuples(table.read()) == [("z", 0, 9)]


def test_writer_expires_only_its_own_superseded_partitions(spark, table, tmp_path):
    writer = VersionedTable(spark, str(tmp_path / "table"), "part")
    for value in range(4):
        partitions = [1, 2] if value == 0 else [1]
        changes_df = items(
            spark, *(("z", value, partition) for partition in partitions)
        )
        writer.revise(
            changes_df,
            lambda stored_df, new_df: stored_df.unionByName(new_df),
            {"step": value},
        )
        writer.expire(keep_versions=2)
    folder_counts = Counter(
        path.name for path in tmp_path.glob("table/data/*/part=[12]")
    )
    assert folder_counts == {"part=1": 3, "part=2": 2}
    assert (table.read().count(), table.current().note) == (10, {"step": 3})


def test_incremental_table_compacts_increments_and_expires_only_its_own(
    spark, tmp_path
):
    def open_table() -> IncrementalAggregateTable:
        return IncrementalAggregateTable(
            spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id")), 2
        )

    open_table().add(0, spark.range(100, 101))
    writer = open_table()
    for batch_id in [*range(9), 3, 8]:
        writer.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert collect_sorted_tuples(open_table().read()) == [(136,)]
    retained_batch_ids = [
        sorted(int(p.name[:12]) for p in tmp_path.glob(f"{subfolder}/0*"))
        for subfolder in ("increments", "folded")
    ]
    assert retained_batch_ids == [[0, 5, 6, 7, 8], [5, 7]]


WRITING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "output_dir" in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_is_idempotent(spark, awkward_data, tmp_path, name):
    first_result, second_result = (
        WRITING_JOBS[name](spark, awkward_data, output_dir=str(tmp_path))
        .drop("action")
        .toArrow()
        for _ in range(2)
    )
    assert diff_tables(second_result, first_result) == ""


def test_increment_is_applied_exactly_once(spark, tmp_path):
    totals = upkeep.segment_totals_table(spark, str(tmp_path))
    trip = {"duration_min": 1.0, "distance_km": 1.0, "price": 1.0}
    trips_df = trips_frame(
        spark, [trip | {"arrived_at": at("23:59", days)} for days in range(4)]
    )
    upkeep.update_segment_totals(
        trips_df.filter("offset_id < 3"), totals, date(2025, 3, 5)
    )
    upkeep.update_segment_totals(trips_df, totals, date(2025, 3, 4))
    assert totals.last()[0] == 2
    assert collect_sorted_tuples(totals.read(), "count") == [(4,)] * 4


def test_backfill_and_lookups_return_one_row_per_key_after_history_correction(
    spark, tmp_path
):
    root = str(tmp_path / "out")
    for price, other_driver_id in ((10.0, "D2"), (12.0, "D3"), (12.0, "D3")):
        export_rows = [
            {"driver_id": driver_id, "start_time": str(at("00:01")), "price": price}
            for driver_id in ("D1", other_driver_id)
        ]
        result_df = history.history_backfill(
            spark, write_tables(tmp_path, trip_history=export_rows), output_dir=root
        )
        driver_rows = collect_sorted_tuples(
            result_df.filter("metric_table = 'driver'"), "driver_id", "total_price"
        )
        assert driver_rows == [("D1", price), (other_driver_id, price)]
        assert collect_sorted_tuples(
            Lookup.of_driver("D1").in_folder(spark, root), "total_revenue"
        ) == [(price,)]
    assert len(list(Path(root).glob(f"{DRIVER_METRICS.folder}*"))) == 2


def test_corrected_backfill_supersedes_previous_metrics(spark, tmp_path):
    for price in (1.0, 2.0, 1.0):
        trips_df = trips_frame(spark, [{"start_time": at("00:01"), "price": price}])
        upkeep.sync_metric_folders(trips_df, str(tmp_path))
        latest_df = get_latest_rows(read_lines(spark, str(tmp_path)), DRIVER_METRICS)
        assert collect_sorted_tuples(latest_df, "total_revenue") == [(price,)]


def test_batch_write_to_streaming_sink_folder_is_rejected(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="A stream writes"):
        publish_folder(spark.range(1), str(tmp_path))


def test_clean_and_quarantined_trips_are_stored_in_separate_partitions(
    spark, awkward_data, tmp_path
):
    feed.trip_quality_report(spark, awkward_data, output_dir=str(tmp_path))
    clean_rows, quarantined_rows = (
        collect_dicts(spark.read.parquet(f"{tmp_path}/checked-trips/verdict={verdict}"))
        for verdict in ("clean", "quarantine")
    )
    assert (
        len(clean_rows) + len(quarantined_rows)
        == run_sql(awkward_data, "FROM trips").num_rows
    )
    assert not any(row["broken_rules"] for row in clean_rows)
    assert all(row["broken_rules"] for row in quarantined_rows)


def test_export_with_schema_mismatch_is_rejected(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    path = tmp_path / "trip_history.parquet"
    pq.write_table(pq.read_table(path).drop_columns("price"), path)
    with pytest.raises(
        SchemaMismatchError, match="price should be double but is missing"
    ):
        history.history_load(spark, data_dir)


def test_published_files_are_sorted_by_start_time_and_match_history(
    spark, any_data, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_rows = collect_dicts(
            history.history_publish(spark, any_data, output_dir=str(tmp_path))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "topic").glob("publish-*/part-*"))
    lines = [line for path in files for line in path.read_text().splitlines()]
    assert len(files) > 1 and sorted(lines) == sorted(
        row["payload"] for row in result_rows
    )

    trips = [json.loads(line) for line in lines]
    for trip in trips:
        for field in ("start_time", "end_time"):
            trip[field] = trip[field] and datetime.fromisoformat(trip[field])
    start_times = [trip["start_time"] for trip in trips]
    assert start_times == sorted(start_times)

    history_sql = f"({expected_sql('history_load')}) WHERE start_time IS NOT NULL"
    published_sql = (
        f"SELECT * EXCLUDE (trip_date) REPLACE ({FINITE_MEASURES}) FROM {history_sql}"
    )
    expected = run_sql(any_data, published_sql)
    assert diff_tables(frame(spark, schemas.TRIP_SCHEMA, trips), expected) == ""

    interval = timedelta(minutes=5)
    for row in result_rows:
        message = json.loads(row["payload"])
        assert row["trip_id"] == message["trip_id"]
        assert row["start_time"] == datetime.fromisoformat(message["start_time"])
        assert (
            row["slice_start"]
            == start_times[0]
            + (row["start_time"] - start_times[0]) // interval * interval
        )


def test_last_slice_is_included_when_trip_starts_on_its_boundary(spark, tmp_path):
    export_rows = [
        {"start_time": str(at(start_time))} for start_time in ("00:01", "00:11")
    ]
    slices_df = history.history_slices(
        spark, write_tables(tmp_path, trip_history=export_rows)
    )
    assert collect_sorted_tuples(slices_df, "slice_start", "trip_count") == [
        (at("00:01"), 1),
        (at("00:06"), 0),
        (at("00:11"), 1),
    ]
