"""Tests for streaming jobs across micro-batches and restarts. Data is synthetic."""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, unix_seconds

from curbflow import schemas
from curbflow.functions.times import DAY, HOUR, SECOND
from curbflow.jobs import streams as jobs
from curbflow.jobs.expected import expected_sql
from curbflow.plans.segments import SEGMENT_METRICS_SCHEMA
from curbflow.schemas import DRIVER_METRICS, METRIC_TABLES
from curbflow.sources.metric_folders import read_folder
from curbflow.sources.tables import read_table, stream_parquet
from curbflow.sources.topics import TextFolderTopic
from curbflow.streaming import driver_totals, ledger, messages, next_pickups, replay
from curbflow.streaming import trips as trip_streams
from curbflow.streaming.runtime import LOSSES, StreamJob, StreamSettings
from tests.support import (
    arrow_table,
    at,
    with_delivery_defaults,
    diff_tables,
    run_sql,
    sample_data_dir,
    collect_sorted_tuples,
    write_tables,
)

SEGMENT_MESSAGE = {
    "trip_id": "T1",
    "driver_id": "D1",
    "passenger_id": "P1",
    "start_location_id": 0,
    "duration_min": 4,
    "distance_km": 2,
    "price": 8,
}


class LandingFolder:
    """A streaming source folder to which files are added atomically."""

    def __init__(self, path: Path):
        path.mkdir()
        self.path = str(path)

    def add_lines(self, *lines: str) -> None:
        staging_path = self._draft()
        staging_path.write_text("".join(f"{line}\n" for line in lines))
        staging_path.rename(staging_path.with_name(staging_path.name[1:]))

    def add_starts(self, *start_times: str) -> None:
        self.add_lines(
            *(
                json.dumps({"driver_id": "D1", "start_time": str(at(t))})
                for t in start_times
            )
        )

    def add_trips(self, rows: list[dict]) -> None:
        staging_path = self._draft()
        pq.write_table(arrow_table(schemas.DELIVERED_TRIP_SCHEMA, rows), staging_path)
        staging_path.rename(staging_path.with_name(staging_path.name[1:]))

    def trips(self, spark):
        return stream_parquet(spark, self.path, schemas.DELIVERED_TRIP_SCHEMA)

    def _draft(self) -> Path:
        return Path(self.path) / f"_{uuid.uuid4().hex}"


@pytest.fixture
def inbox(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "inbox")


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "out"), state_partitions=2)


def run_driver_metrics(spark, inbox, settings) -> StreamJob:
    topic = TextFolderTopic(inbox.path)
    return messages.start_trip_metrics(spark, topic, settings, [DRIVER_METRICS]).wait()


def stored_counts(spark, settings) -> list[tuple]:
    stored_df = read_folder(
        spark, settings.folder(DRIVER_METRICS.folder), DRIVER_METRICS.schema
    )
    return collect_sorted_tuples(stored_df, "window_start", "trip_count")


def remove_last_commit(settings: StreamSettings, query_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(settings.checkpoint(query_name)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def split_by_start_time(data_dir: str, num_batches: int) -> list[list[dict]]:
    """Split the trips into batches in event-time order so that no trip arrives late."""
    rows = run_sql(data_dir, "FROM trips ORDER BY start_time, offset_id").to_pylist()
    batch_size = len(rows) // num_batches + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def wait_until(condition, timeout_seconds: float = 90) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.2)
    return condition()


def test_late_trips_count_until_their_window_closes(spark, inbox, settings):
    steps = [
        (["00:00", "00:04:59.999", "00:05", "00:05:29.999"], [], 0),
        (["00:01", "00:05:30"], [(at("00:00"), 3)], 0),
        (["00:02", "00:10:29.999"], [(at("00:00"), 3)], 1),
        (["00:10:30"], [(at("00:00"), 3), (at("00:05"), 3)], 0),
    ]
    for start_times, expected_counts, expected_dropped in steps:
        inbox.add_starts(*start_times)
        job = run_driver_metrics(spark, inbox, settings)
        assert stored_counts(spark, settings) == expected_counts
        assert job.dropped_as_late(DRIVER_METRICS.folder) == expected_dropped


def test_restarts_do_not_lose_or_duplicate_rows(spark, inbox, settings):
    inbox.add_starts("00:01", "00:06")
    run_driver_metrics(spark, inbox, settings)
    for query_name in (messages.DECODED_TRIPS, DRIVER_METRICS.folder):
        remove_last_commit(settings, query_name)
    run_driver_metrics(spark, inbox, settings)
    assert stored_counts(spark, settings) == [(at("00:00"), 1)]

    inbox.add_starts("00:07", "00:11")
    resumed_job = run_driver_metrics(spark, inbox, settings)
    progress = resumed_job.queries[messages.DECODED_TRIPS].recentProgress
    assert sum(batch.numInputRows for batch in progress) == 2

    folder = Path(settings.folder(DRIVER_METRICS.folder))
    files = sorted(folder.glob("part-*"))
    run_driver_metrics(spark, inbox, settings)
    assert sorted(folder.glob("part-*")) == files

    (folder / "part-uncommitted.json").write_text(
        '{"driver_id": "D9", "trip_count": 9}\n'
    )
    assert stored_counts(spark, settings) == [(at("00:00"), 1), (at("00:05"), 2)]


def test_writes_json_metrics_and_rejected_payloads(spark, inbox, settings):
    inbox.add_lines('{"start_time": "2025-03-03T00:01:00", "price": 2.5}', "ping")
    inbox.add_starts("00:06")
    messages.start_trip_metrics(spark, TextFolderTopic(inbox.path), settings).wait()
    common_fields = {
        "trip_count": 1,
        "window_start": "2025-03-03 00:00:00",
        "window_end": "2025-03-03 00:05:00",
    }
    for table, price_column in zip(
        METRIC_TABLES, ("total_revenue", "total_spent", "total_revenue")
    ):
        text = "".join(
            path.read_text()
            for path in Path(settings.folder(table.folder)).glob("part-*")
        )
        assert json.loads(text) == dict.fromkeys(table.columns) | common_fields | {
            price_column: 2.5
        }
    rejected_df = spark.read.parquet(
        f"{settings.folder(messages.DECODED_TRIPS)}/status=rejected"
    )
    assert collect_sorted_tuples(rejected_df, "reason", "payload") == [
        ("not_object", "ping")
    ]


def test_max_clock_lead_protects_watermark_from_future_timestamps(
    spark, inbox, settings
):
    settings = replace(settings, max_clock_lead=DAY)
    inbox.add_lines('{"start_time": "2999-01-01T00:00:00"}')
    inbox.add_starts("00:01")
    run_driver_metrics(spark, inbox, settings)
    inbox.add_starts("00:02", "00:06")
    run_driver_metrics(spark, inbox, settings)
    assert stored_counts(spark, settings) == [(at("00:00"), 2)]


def test_live_job_runs_until_stopped(spark, inbox, settings):
    settings = replace(settings, live=True, output_every="200 milliseconds")
    with messages.start_trip_metrics(
        spark, TextFolderTopic(inbox.path), settings
    ) as job:
        inbox.add_starts("00:01", "00:06")
        assert wait_until(lambda: stored_counts(spark, settings) == [(at("00:00"), 1)])
        assert [query.isActive for query in job.queries.values()] == [True] * 4
    assert not spark.streams.active


def test_one_failing_query_stops_the_whole_job(spark, inbox, settings):
    inbox.add_lines("x")
    lines_df = TextFolderTopic(inbox.path).stream(spark)
    job = StreamJob(spark, replace(settings, live=True)).append_json(lines_df, "sound")
    job.append_json(
        lines_df.select(raise_error("payload").cast("int").alias("never")), "broken"
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active


def test_starting_query_preserves_session_config(spark, inbox, settings):
    original_conf = dict(spark.conf.getAll)
    inbox.add_lines('{"price": 1}', '{"price": "x"}', "ping")
    job = messages.start_fare_tap(spark, TextFolderTopic(inbox.path), settings).wait()
    assert job.observed(messages.FARE_DEBUG, "rejected") == 2
    assert dict(spark.conf.getAll) == original_conf


def test_processing_time_windows_close_while_source_is_idle(spark, inbox, settings):
    settings = replace(
        settings, live=True, window=2 * SECOND, output_every="200 milliseconds"
    )

    def read_emitted_rows() -> list[tuple]:
        folder = settings.folder(messages.PROCESSING_TIME_SEGMENTS)
        return collect_sorted_tuples(
            read_folder(spark, folder, SEGMENT_METRICS_SCHEMA),
            "segment",
            "segment_key",
            "count",
        )

    started_at = time.time()
    inbox.add_lines(json.dumps(SEGMENT_MESSAGE), json.dumps(SEGMENT_MESSAGE))
    with messages.start_clock_segments(spark, TextFolderTopic(inbox.path), settings):
        expected = [
            ("driver", "D1", 2),
            ("passenger", "P1", 2),
            ("region", "0", 2),
            ("vehicle", "car", 2),
        ]
        assert wait_until(lambda: read_emitted_rows() == expected)
    stored_df = read_folder(
        spark,
        settings.folder(messages.PROCESSING_TIME_SEGMENTS),
        SEGMENT_METRICS_SCHEMA,
    )
    window_ends = collect_sorted_tuples(stored_df.select(unix_seconds("window_end")))
    assert all(started_at <= end <= time.time() for (end,) in window_ends)


def test_processing_time_job_counts_all_accepted_messages_in_closed_windows(spark):
    data_dir = sample_data_dir("sf0.001")
    started_at = time.time()
    result_df = jobs.stream_wall_clock_segments(spark, data_dir, window_seconds=3)
    windows = collect_sorted_tuples(
        result_df.select(unix_seconds("window_start"), unix_seconds("window_end"))
    )
    assert all(started_at < end == start + 3 <= time.time() for start, end in windows)
    accepted_count = run_sql(data_dir, expected_sql("segment_decode")).num_rows
    assert [
        n for _, n in collect_sorted_tuples(result_df.groupBy("segment").sum("count"))
    ] == [accepted_count] * 4


def test_processing_time_job_resumes_with_new_messages_and_terminates(
    spark, inbox, settings
):
    settings = replace(settings, window=SECOND, output_every="200 milliseconds")
    for count in (1, 2):
        inbox.add_lines(json.dumps(SEGMENT_MESSAGE))
        messages.start_clock_segments(spark, TextFolderTopic(inbox.path), settings)
        stored_df = read_folder(
            spark,
            settings.folder(messages.PROCESSING_TIME_SEGMENTS),
            SEGMENT_METRICS_SCHEMA,
        )
        assert [
            n
            for _, n in collect_sorted_tuples(stored_df.groupBy("segment").sum("count"))
        ] == [count] * 4


def test_rejects_are_counted_and_stored_beyond_recent_progress_limit(
    spark, inbox, settings
):
    for _ in range(12):
        inbox.add_lines("ping")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    try:
        job = messages.start_fare_tap(
            spark, TextFolderTopic(inbox.path, 1), settings
        ).wait()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert job.observed(messages.FARE_DEBUG, "rejected") == 12
    assert collect_sorted_tuples(
        spark.read.json(settings.folder(LOSSES)), "batch", "rejected"
    ) == [(n, 1) for n in range(12)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(settings.folder(messages.FARE_REJECTS)), "payload"
        )
        == [("ping",)] * 12
    )


def test_new_file_with_old_modification_time_is_read(spark, inbox, settings):
    inbox.add_lines('{"price": 1}')
    messages.start_fare_tap(spark, TextFolderTopic(inbox.path), settings).wait()
    restored_file = Path(inbox.path) / "restored"
    restored_file.write_text('{"price": 2}\n')
    os.utime(restored_file, (10**9, 10**9))
    messages.start_fare_tap(spark, TextFolderTopic(inbox.path), settings).wait()
    assert collect_sorted_tuples(
        spark.read.json(settings.folder(messages.FARE_DEBUG)), "price"
    ) == [(1.0,), (2.0,)]


@pytest.mark.parametrize("name", ["stream_dedup_trips", "stream_sliding_demand"])
def test_timestamps_at_or_before_unix_epoch_are_kept(spark, tmp_path, name):
    start_times = [
        datetime(1970, 1, 1),
        datetime(1969, 7, 20),
        datetime(1, 1, 2),
        at("00:00"),
        at("09:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=with_delivery_defaults({"start_time": start} for start in start_times),
    )
    expected = run_sql(data_dir, expected_sql(name))
    assert (
        expected.num_rows >= 5
        and diff_tables(getattr(jobs, name)(spark, data_dir), expected) == ""
    )


def test_replay_delivers_messages_exactly_once_after_crash_between_deliveries(
    spark, awkward_data, tmp_path
):
    messages_df = read_table(spark, awkward_data, "trip_messages")
    next(
        replay.replay_deliveries(messages_df, [at("09:00", 15)], f"{tmp_path}/landing")
    )
    for _ in range(2):
        result_df = jobs.stream_restart(spark, awkward_data, output_dir=str(tmp_path))
        assert (
            diff_tables(
                result_df, run_sql(awkward_data, expected_sql("stream_restart"))
            )
            == ""
        )
        assert (
            spark.read.parquet(f"{tmp_path}/{messages.DECODED_TRIPS}").count()
            == messages_df.count()
        )


def test_ledger_retains_dropped_messages_and_reconciles_with_metrics(
    spark, inbox, settings
):
    late_payload = json.dumps({"start_time": str(at("00:02")), "price": 2.5})
    for lines, start_times in (
        ([], ["00:01", "00:06"]),
        ([late_payload, late_payload, "ping"], ["00:07", "00:11"]),
    ):
        inbox.add_lines(*lines)
        inbox.add_starts(*start_times)
        ledger.start_accounted_metrics(
            spark, TextFolderTopic(inbox.path), settings
        ).wait()
        remove_last_commit(settings, ledger.LEDGER)
    audit_ledger = ledger.AuditLedger(spark, settings)
    assert collect_sorted_tuples(
        audit_ledger.read(10**6 * HOUR).drop("delivery_start")
    ) == [(7, 1, 2, 4, 5.0, 1)]
    assert stored_counts(spark, settings) == [(at("00:00"), 1), (at("00:05"), 2)]
    assert collect_sorted_tuples(audit_ledger.lost_messages(), "status", "payload") == [
        *[("late", late_payload)] * 2,
        ("rejected", "ping"),
    ]
    assert not any(Path(settings.folder(ledger.SORTED_MESSAGES)).iterdir())


def test_live_ledger_folder_count_stays_bounded(spark, inbox, settings):
    settings = replace(
        settings, live=True, output_every="100 milliseconds", state_partitions=1
    )
    audit_ledger = ledger.AuditLedger(spark, settings, fold_every=2, detailed_batches=2)
    folder_counts = []
    with audit_ledger.start(TextFolderTopic(inbox.path)) as job:
        for minute in range(1, 40, 5):
            inbox.add_lines(
                json.dumps({"start_time": str(at(f"00:{minute:02}"))}), "ping"
            )
            job.catch_up()
            patterns = f"{ledger.LEDGER}/*/0*", f"{ledger.SORTED_MESSAGES}/*"
            folder_counts.append(
                [
                    len(list(Path(settings.output_root).glob(pattern)))
                    for pattern in patterns
                ]
            )
    assert all(
        ledger_count <= 6 and staged_count <= 1
        for ledger_count, staged_count in folder_counts
    )
    assert collect_sorted_tuples(
        audit_ledger.read(10**6 * HOUR).drop("delivery_start")
    ) == [(16, 8, 0, 8, 0.0, 1)]
    assert (
        len(stored_counts(spark, settings)),
        audit_ledger.lost_messages().count(),
    ) == (7, 8)
    latest_snapshot = max(Path(settings.folder(ledger.LEDGER)).glob("folded/0*"))
    batch_ids = [
        batch_id
        for (batch_id,) in collect_sorted_tuples(
            spark.read.parquet(str(latest_snapshot)), "batch"
        )
    ]
    # The older batches may span an hour boundary.
    assert batch_ids[-3:] == [5, 6, 7] and len(batch_ids) <= 4


def test_staged_batches_from_stopped_job_are_written_on_restart(spark, inbox, settings):
    inbox.add_starts("00:01", "00:02")
    ledger.AuditLedger(spark, settings).start_sorting(
        TextFolderTopic(inbox.path)
    ).wait()
    inbox.add_starts("00:06")
    ledger.start_accounted_metrics(spark, TextFolderTopic(inbox.path), settings).wait()
    assert stored_counts(spark, settings) == [(at("00:00"), 2)]
    remaining_paths = Path(settings.folder(ledger.SORTED_MESSAGES)).iterdir()
    assert [path.name for path in remaining_paths] == [f"batch-{0:012d}"]


def test_batch_writes_only_changed_drivers(spark, inbox, settings):
    for first_offset, driver_ids in ((0, range(50)), (50, [7])):
        inbox.add_trips(
            with_delivery_defaults(
                ({"driver_id": f"D{n}", "start_time": at("00:00")} for n in driver_ids),
                first_offset,
            )
        )
        driver_totals.start_driver_totals(inbox.trips(spark), settings).wait()
    increment_paths = sorted(
        Path(settings.folder(driver_totals.DRIVER_TOTALS)).glob("increments/0*")
    )
    assert [spark.read.parquet(str(path)).count() for path in increment_paths] == [
        50,
        1,
    ]
    assert collect_sorted_tuples(
        driver_totals.read_driver_totals(spark, settings).agg(F.sum("trip_count"))
    ) == [(51,)]


def test_old_pickup_states_are_removed(spark, awkward_data, inbox, settings):
    for batch in split_by_start_time(awkward_data, 4):
        inbox.add_trips(batch)
    trips_df = stream_parquet(
        spark, inbox.path, schemas.DELIVERED_TRIP_SCHEMA, max_files_per_batch=1
    )
    next_pickups.start_next_pickups(trips_df, settings).wait()
    assert len(list(Path(settings.checkpoint("next-pickups-open")).glob("0*"))) == 2


@pytest.mark.parametrize(
    ("name", "transform"),
    [
        ("stream_dedup_trips", trip_streams.without_redeliveries),
        ("stream_sliding_demand", trip_streams.sliding_demand),
        ("stream_hourly_rollup", trip_streams.hourly_rollup),
        ("stream_passenger_journeys", trip_streams.passenger_journeys),
        ("stream_surge_episodes", trip_streams.surge_episodes),
    ],
)
def test_state_persists_across_restarts(
    spark, awkward_data, inbox, settings, name, transform
):
    for batch in split_by_start_time(awkward_data, 4):
        inbox.add_trips(batch)
        stream_df = transform(inbox.trips(spark), settings)
        StreamJob(spark, settings).append_parquet(stream_df, name).wait()
    stored_df = spark.read.parquet(settings.folder(name))
    assert diff_tables(stored_df, run_sql(awkward_data, expected_sql(name))) == ""


def test_deduplication_state_is_evicted_by_watermark(spark, inbox, settings):
    inbox.add_trips(
        with_delivery_defaults(
            {"start_time": at(f"00:{minute:02}")} for minute in range(10)
        )
    )
    deduplicated_df = trip_streams.without_redeliveries(inbox.trips(spark), settings)
    job = StreamJob(spark, settings).append_parquet(deduplicated_df, "distinct").wait()
    progress = job.queries["distinct"].recentProgress
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in progress) == 9


def test_next_pickups_are_unaffected_by_batch_boundaries_or_crashes(
    spark, small_pieces, awkward_data, inbox, settings
):
    for batch in split_by_start_time(awkward_data, 4):
        inbox.add_trips(batch)
        next_pickups.start_next_pickups(inbox.trips(spark), settings).wait()
        remove_last_commit(settings, next_pickups.NEXT_PICKUPS)
    expected = run_sql(awkward_data, expected_sql("stream_next_pickups"))
    assert diff_tables(next_pickups.read_next_pickups(spark, settings), expected) == ""


def test_driver_totals_do_not_double_count_replayed_batches(
    spark, awkward_data, inbox, settings
):
    for batch in reversed(split_by_start_time(awkward_data, 3)):
        inbox.add_trips(batch)
        driver_totals.start_driver_totals(inbox.trips(spark), settings).wait()
        remove_last_commit(settings, driver_totals.DRIVER_TOTALS)
    expected = run_sql(awkward_data, expected_sql("stream_driver_totals"))
    assert (
        diff_tables(driver_totals.read_driver_totals(spark, settings), expected) == ""
    )
