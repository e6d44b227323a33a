"""Tests for incremental compaction of metric folders and concurrent lookups. Data is synthetic.

To verify that a file is not read, the tests deliberately corrupt or delete it.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from curbflow import cli
from curbflow.batch import upkeep
from curbflow.jobs.expected import expected_sql
from curbflow.plans.lookups import Lookup, NotFoundError
from curbflow.schemas import DRIVER_METRICS
from curbflow.sources.metric_folders import COMMIT_LOG
from curbflow.sources.topics import TextFolderTopic
from curbflow.sources.versioned import VersionedTable
from curbflow.store.buckets import FolderBucket
from curbflow.store.live import COMPACTED, MetricStore
from curbflow.streaming.compaction import wait_and_compact
from curbflow.streaming.messages import start_trip_metrics
from curbflow.streaming.runtime import StreamJob, StreamSettings
from tests.support import at, trips_frame, collect_sorted_tuples
from tests.test_lookups import line
from tests.test_streaming import LandingFolder

ALL_DATES_LOOKUP = Lookup.of_driver("D1")
FIRST_DAY_LOOKUP = Lookup.of_driver("D1", "2025-03-03", "2025-03-04")


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the metrics"


@pytest.fixture
def store(spark, root) -> MetricStore:
    return MetricStore.of_folders(spark, str(root))


def window(
    trip_count: int, days: int = 0, start: str = "00:00", end: str = "00:05"
) -> str:
    return line(trip_count, start, end, days, driver_id="D1")


def write_metric_file(
    folder: Path, name: str, *lines: str, modified: int | None = None
) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    (path := folder / name).write_text("".join(f"{text}\n" for text in lines))
    if modified:
        os.utime(path, (modified, modified))
    return path


def counts(df) -> list[int]:
    return [count for (count,) in collect_sorted_tuples(df, "trip_count")]


def scanned_inputs(df) -> list[str]:
    """Return the partition dates of compacted input files and the names of uncompacted ones."""
    paths = [Path(path) for path in df.inputFiles()]
    return sorted(
        {
            path.parent.name[-10:] if path.suffix == ".parquet" else path.name
            for path in paths
        }
    )


def test_single_day_lookup_scans_only_its_partition_and_uncompacted_files(store, root):
    folder = root / DRIVER_METRICS.folder
    write_metric_file(
        folder,
        "part-a",
        window(1),
        window(1),
        window(2, days=1),
        window(3, days=-1),
        "cut o",
    )
    write_metric_file(
        folder, "part-b [copy]", window(4), '{"driver_id": "D1", "trip_count": 5}'
    )
    write_metric_file(folder / "archive", "part-z", window(99))
    before = [
        collect_sorted_tuples(lookup.in_store(store))
        for lookup in (FIRST_DAY_LOOKUP, ALL_DATES_LOOKUP)
    ]
    assert store.compact(DRIVER_METRICS) == 2
    assert [
        collect_sorted_tuples(lookup.in_store(store))
        for lookup in (FIRST_DAY_LOOKUP, ALL_DATES_LOOKUP)
    ] == before
    assert len(before[1]) == 6

    write_metric_file(folder, "part-c", window(6), window(7, days=1))
    result_df = FIRST_DAY_LOOKUP.in_store(store)
    assert (counts(result_df), scanned_inputs(result_df)) == (
        [1, 1, 4, 6],
        ["2025-03-03", "part-c"],
    )


def test_compaction_reads_only_new_files_and_rewrites_only_affected_partitions(
    store, root
):
    def list_compacted_paths() -> set[Path]:
        return set((root / COMPACTED).rglob("*"))

    folder = root / DRIVER_METRICS.folder
    first_file = write_metric_file(folder, "part-b", window(1), window(2, days=1))
    store.compact(DRIVER_METRICS)
    initial_paths = list_compacted_paths()
    assert (
        store.compact(DRIVER_METRICS) == 0 and list_compacted_paths() == initial_paths
    )

    first_file.unlink()
    write_metric_file(folder, "part-a", window(3), modified=10**9)
    assert store.compact(DRIVER_METRICS) == 1
    rewritten_partitions = {
        path.name
        for path in list_compacted_paths() - initial_paths
        if "window_date" in path.name
    }
    assert rewritten_partitions == {"window_date=2025-03-03"}
    latest = collect_sorted_tuples(
        ALL_DATES_LOOKUP.latest_in_store(store),
        "trip_count",
        "versions",
        "compacted_by",
    )
    assert latest == [(1, 2, 1), (2, 1, 1)]


def test_lookups_are_consistent_before_during_and_after_interrupted_compaction(
    store, root, monkeypatch
):
    def collect_latest() -> list[tuple]:
        return collect_sorted_tuples(
            ALL_DATES_LOOKUP.latest_in_store(store), "trip_count", "versions"
        )

    def raise_with_lookup_result(*_: object) -> None:
        raise InterruptedError(collect_latest())

    folder = root / DRIVER_METRICS.folder
    write_metric_file(folder, "part-a", window(1), modified=10**9)
    store.compact(DRIVER_METRICS)
    write_metric_file(folder, "part-b", window(2), window(3))
    snapshot_df = ALL_DATES_LOOKUP.latest_in_store(store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError) as exc_info:
        patch.setattr(VersionedTable, "_ranges_in", raise_with_lookup_result)
        store.compact(DRIVER_METRICS)
    assert exc_info.value.args[0] == collect_latest() == [(3, 3)]

    write_metric_file(folder, "part-c", window(4, days=1))
    assert store.compact(DRIVER_METRICS) == 2
    assert collect_sorted_tuples(snapshot_df, "trip_count", "versions") == [(3, 3)]
    latest = collect_sorted_tuples(
        ALL_DATES_LOOKUP.latest_in_store(store),
        "trip_count",
        "versions",
        "compacted_by",
    )
    assert latest == [(3, 3, 2), (4, 1, 3)]


def test_compaction_preserves_lookup_results_for_invalid_windows(store, root):
    inverted_window = json.loads(window(1, days=9)) | {"window_end": str(at("00:05"))}
    null_end_window = json.loads(window(3)) | {"window_end": None}
    lines = [json.dumps(inverted_window), window(2), json.dumps(null_end_window)]
    write_metric_file(root / DRIVER_METRICS.folder, "part-a", *lines)
    for _ in range(2):
        assert counts(FIRST_DAY_LOOKUP.in_store(store)) == [1, 2]
        assert counts(FIRST_DAY_LOOKUP.latest_in_store(store)) == [1]
        store.compact(DRIVER_METRICS)


def test_streaming_sink_folder_is_tracked_by_commit_log_position(spark, store, root):
    input_folder = root / "inbox"
    folder = root / DRIVER_METRICS.folder

    def run_stream(*trip_counts: int) -> None:
        for trip_count in trip_counts:
            write_metric_file(input_folder, str(trip_count), window(trip_count))
        reader = spark.readStream.schema(DRIVER_METRICS.schema).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.json(str(input_folder))
        StreamJob(spark, StreamSettings(str(root))).append_json(
            stream_df, DRIVER_METRICS.folder
        ).wait()

    run_stream(0, 1)
    assert store.compact(DRIVER_METRICS) == 2
    for path in folder.glob("part-*"):
        path.write_text("damaged on purpose")
    write_metric_file(folder, "part-uncommitted", window(99))
    run_stream(2)
    listing = FolderBucket(spark, str(root)).listing(
        DRIVER_METRICS, position=1, thorough=True
    )
    assert collect_sorted_tuples(listing.files, "position") == [(2,)]
    assert counts(ALL_DATES_LOOKUP.in_store(store)) == [0, 1, 2]

    # The tenth commit log entry is a compact file that includes all earlier entries.
    run_stream(*range(3, 12))
    assert (folder / COMMIT_LOG / "9.compact").exists()
    assert counts(ALL_DATES_LOOKUP.in_store(store)) == list(range(12))
    assert [store.compact(DRIVER_METRICS) for _ in range(2)] == [10, 0]
    result_df = ALL_DATES_LOOKUP.in_store(store)
    assert (counts(result_df), scanned_inputs(result_df)) == (
        list(range(12)),
        ["2025-03-03"],
    )


def test_live_job_compacts_its_output_and_expires_old_versions(
    spark, store, root, tmp_path
):
    inbox = LandingFolder(tmp_path / "inbox")
    start_times = [f"00:{minute:02}" for minute in range(1, 30, 5)]
    settings = StreamSettings(
        str(root), live=True, output_every="100 milliseconds", state_partitions=1
    )
    job = start_trip_metrics(
        spark, TextFolderTopic(inbox.path), settings, [DRIVER_METRICS]
    )

    def send_next_trip_and_check_done() -> bool:
        inbox.add_starts(start_times.pop(0))
        job.catch_up()
        return not start_times

    with job:
        wait_and_compact(job, every_seconds=0, until=send_next_trip_and_check_done)
    result_df = ALL_DATES_LOOKUP.in_store(store)
    assert (counts(result_df), scanned_inputs(result_df)) == ([1] * 5, ["2025-03-03"])
    assert len(list((root / COMPACTED).rglob("window_date=*"))) == store.keep_versions


def test_corrected_backfill_replaces_compacted_data(spark, root, capsys):
    lookup_args = ["lookup", str(root), "driver", "D1"]
    for price in (1.0, 2.0):
        trips_df = trips_frame(
            spark, [{"driver_id": "D1", "start_time": at("00:01"), "price": price}]
        )
        upkeep.sync_metric_folders(trips_df, str(root))
        for command in (
            lookup_args,
            ["compact", str(root)],
            [*lookup_args, "--latest"],
        ):
            assert cli.main(command) == 0
        before, _, after = capsys.readouterr().out.splitlines()
        assert json.loads(before)["total_revenue"] == price
        assert json.loads(after) == json.loads(before) | {
            "versions": 1,
            "compacted_by": 1,
        }


def test_lookup_raises_not_found_after_compacting_empty_store(store):
    assert upkeep.compact_store(store) == 0
    with pytest.raises(NotFoundError):
        ALL_DATES_LOOKUP.in_store(store)
