"""Tests for lookups against on-disk folders. Records are synthetic, some deliberately truncated."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from curbflow import cli
from curbflow.batch import upkeep
from curbflow.plans import stored_metrics
from curbflow.plans.lookups import Lookup, NotFoundError
from curbflow.schemas import (
    DRIVER_METRICS,
    LOOKUP_REQUEST_SCHEMA,
    METRIC_LINE_SCHEMA,
    PASSENGER_METRICS,
    ROUTE_METRICS,
)
from curbflow.sources.metric_folders import read_lines
from curbflow.sources.tables import read_table
from curbflow.store.buckets import FolderBucket
from curbflow.store.intake import metric_table
from tests.support import at, frame, collect_dicts, run_sql, collect_sorted_tuples


def line(count: int, start: str, end: str, days: int = 0, **keys: object) -> str:
    window = {"window_start": str(at(start, days)), "window_end": str(at(end, days))}
    return json.dumps({**keys, "trip_count": count, **window})


def route(origin: int | None, destination: int) -> dict:
    return {"start_location_id": origin, "end_location_id": destination}


@pytest.fixture
def root(tmp_path: Path) -> str:
    ignored_lines = [line(99, "00:00", "00:05", driver_id="D1")]
    files = {
        f"{DRIVER_METRICS.folder}/part-a": [
            line(1, "00:00", "00:05", driver_id="D1"),
            "",
            line(2, "00:05", "00:10", driver_id="D1").replace("D1", "\\u00441"),
            line(3, "00:05", "00:10", driver_id="d1"),
            '{"driver_id": "D1", "trip_co',
        ],
        f"{DRIVER_METRICS.folder}/part-b": [
            line(1, "00:00", "00:05", driver_id="D1"),
            line(4, "00:00", "00:05", days=1, driver_id="D1"),
            '{"driver_id": "D1", "trip_count": 5}',
        ],
        f"{DRIVER_METRICS.folder}/_part-c_tmp": ignored_lines,
        f"{DRIVER_METRICS.folder}/notes.json": ignored_lines,
        f"{DRIVER_METRICS.folder}/archive/part-a": ignored_lines,
        f"{DRIVER_METRICS.folder}/day=1/part-a": ignored_lines,
        f"{DRIVER_METRICS.folder}-old/part-a": ignored_lines,
        f"{PASSENGER_METRICS.folder}/archive/part-a": ignored_lines,
        f"{ROUTE_METRICS.folder}/part-a": [
            line(count, "00:00", "00:05", **route(*endpoints))
            for count, endpoints in enumerate([(0, 2), (2, 0), (None, 2)], start=1)
        ],
    }
    for name, lines in files.items():
        path = tmp_path / "the metrics" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines))
    return str(tmp_path / "the metrics")


@pytest.mark.parametrize(
    ("lookup", "counts"),
    [
        (Lookup.of_driver("D1"), [1, 1, 2, 4, 5]),
        (Lookup.of_driver("D1", "", ""), [1, 1, 2, 4, 5]),
        (Lookup.of_driver("D1", "2025-03-03", "2025-03-03T00:05:00"), [1, 1]),
        (Lookup.of_driver("D1", "2025-03-03 03:05:00+03:00"), [2, 4]),
        (Lookup.of_driver("D1", "2025-03-03 00:00:01", "2025-03-03 00:09:59"), []),
        (Lookup.of_driver("D"), []),
        (Lookup.of_route(), [1, 2, 3]),
        (Lookup.of_route(origin=0), [1]),
        (Lookup.of_route(destination=0), [2]),
        (Lookup.of_route(destination=2, end="2025-03-04"), [1, 3]),
    ],
)
def test_lookup_returns_windows_fully_within_range(spark, root, lookup, counts):
    assert [
        count
        for (count,) in collect_sorted_tuples(
            lookup.in_folder(spark, root), "trip_count"
        )
    ] == counts


@pytest.mark.parametrize(
    "bound", ["last week", "2025-02-31", "20250303", "2025-03-03T25:00", " "]
)
def test_rejects_invalid_time_bound(bound):
    with pytest.raises(ValueError):
        Lookup.of_driver("D1", start=bound)


def test_not_found(spark, root):
    with pytest.raises(NotFoundError, match="no part files"):
        Lookup.of_passenger("P1").in_folder(spark, root)
    with pytest.raises(NotFoundError, match="no part files"):
        Lookup.of_driver("D1").in_folder(spark, f"{root}/elsewhere")
    with pytest.raises(NotFoundError, match="matches"):
        Lookup.of_driver("D2").in_folder(spark, root, must_match=True)
    Path(root, PASSENGER_METRICS.folder, "part-empty").touch()
    assert Lookup.of_passenger("P1").in_folder(spark, root).isEmpty()


def test_scan_preserves_line_numbers(spark, root):
    lines = read_lines(spark, root, [DRIVER_METRICS])
    actual = collect_sorted_tuples(
        stored_metrics.scan_metric_lines(lines), "object_key", "line_no", "trip_count"
    )
    assert [(key[-6:], line_no, count) for key, line_no, count in actual] == [
        ("part-a", 1, 1),
        ("part-a", 3, 2),
        ("part-a", 4, 3),
        ("part-b", 1, 1),
        ("part-b", 2, 4),
        ("part-b", 3, 5),
    ]
    assert stored_metrics.count_malformed_lines(stored_metrics.parse_lines(lines)) == 2


def test_skipped_objects_are_counted(spark, awkward_data):
    skipped_filter = "NOT regexp_matches(object_key, '^[a-z]+-metrics-5min/part-')"
    expected = run_sql(
        awkward_data,
        f"SELECT DISTINCT object_key FROM metric_lines WHERE {skipped_filter}",
    )
    lines = read_table(spark, awkward_data, "metric_lines")
    assert stored_metrics.count_skipped_objects(lines) == expected.num_rows > 0


def test_compacted_lookup_prunes_date_partitions(spark, root, tmp_path):
    upkeep.compact_latest(FolderBucket(spark, root), str(tmp_path / "compacted"))
    table = metric_table(spark, str(tmp_path / "compacted"), DRIVER_METRICS)
    result_df = Lookup.of_driver("D1", "2025-03-03", "2025-03-03 23:00").in_compacted(
        table.read()
    )
    assert sorted(row["trip_count"] for row in collect_dicts(result_df)) == [1, 2]
    # Corrupt the out-of-range partition so the lookup can only succeed by pruning it.
    for path in (tmp_path / "compacted").glob(
        "*/data/*/window_date=2025-03-04/*.parquet"
    ):
        path.write_text("damaged on purpose")
    assert result_df.count() == 2


def test_cli_prints_json_lines_or_exits_with_error(spark, root, capsys):
    assert cli.main(["lookup", root, "route", "--origin", "0"]) == 0
    stored_record = json.loads(line(1, "00:00", "00:05", **route(0, 2)))
    assert (
        json.loads(capsys.readouterr().out)
        == dict.fromkeys(ROUTE_METRICS.columns) | stored_record
    )
    assert cli.main(["lookup", root, "driver", "D2"]) == cli.NOT_FOUND
    with pytest.raises(SystemExit):
        cli.main(["lookup", root, "driver", "D1", "--start", "last week"])
