"""Tests for metrics that retract superseded trips across batches and failures. Data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curbflow import schemas
from curbflow.jobs.expected import expected_sql
from curbflow.operators import repeats
from curbflow.plans import revisions
from curbflow.plans.history import parse_history
from curbflow.plans.lookups import Lookup
from curbflow.schemas import DRIVER_METRICS, METRIC_TABLES, ROUTE_METRICS
from curbflow.session import materialize
from curbflow.sources.tables import read_table
from curbflow.store.intake import metric_table
from curbflow.streaming.revised_metrics import REVISED_METRICS, UpsertMetrics
from curbflow.streaming.runtime import StreamSettings
from tests.support import (
    at,
    with_delivery_defaults,
    frame,
    trips_frame,
    collect_sorted_tuples,
)
from tests.test_streaming import LandingFolder


@pytest.fixture
def inbox(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "inbox")


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "out"))


def trip(
    trip_id: str | None, driver_id: str, price: float | None, days: int = 0, **overrides
) -> dict:
    start_time = at("08:01", days)
    return {
        "trip_id": trip_id,
        "driver_id": driver_id,
        "price": price,
        "start_time": start_time,
        **overrides,
    }


def drivers(metrics: UpsertMetrics) -> list[tuple]:
    return collect_sorted_tuples(
        metrics.read(DRIVER_METRICS), "driver_id", "trip_count", "total_revenue"
    )


def test_revision_retracts_old_row_and_rewrites_only_affected_dates(
    spark, inbox, settings
):
    history = [
        *[trip("T1", "D1", 5e9)] * 2,
        trip("T2", "D2", 0.1),
        trip(None, "D2", None),
    ]
    history.append(trip("T3", "D3", 3.0, days=-1))
    metrics = UpsertMetrics(spark, settings)
    metrics.load(frame(spark, schemas.TRIP_SCHEMA, history))
    assert drivers(metrics) == [("D1", 2, 1e10), ("D2", 2, 0.1), ("D3", 1, 3.0)]

    before_df = metrics.read(DRIVER_METRICS)
    inbox.add_trips(
        with_delivery_defaults(
            [trip("T1", "D4", 1.0, 1), trip("T2", "D2", 1.0, start_time=None)]
        )
    )
    inbox.add_trips(with_delivery_defaults([history[-1]], first_offset=2))
    metrics.start(inbox.trips(spark)).wait()
    assert drivers(metrics) == [("D2", 1, None), ("D3", 1, 3.0), ("D4", 1, 1.0)]
    (unchanged_file,) = set(before_df.inputFiles()) & set(
        metrics.read(DRIVER_METRICS).inputFiles()
    )
    assert "2025-03-02" in unchanged_file and before_df.count() == 3

    inbox.add_trips(
        with_delivery_defaults(
            [trip("T1", "D5", 9.0), trip("T2", "D2", 2.0)], first_offset=3
        )
    )
    metrics.start(inbox.trips(spark)).wait()
    assert drivers(metrics) == [("D2", 2, 2.0), ("D3", 1, 3.0), ("D4", 1, 1.0)]
    result_df = Lookup.of_driver("D4", "2025-03-04").in_compacted(
        metrics.read(DRIVER_METRICS)
    )
    assert collect_sorted_tuples(result_df, "window_start") == [(at("08:00", 1),)]


def test_batches_between_rewrites_are_merged_on_read(spark, inbox, settings):
    metrics = UpsertMetrics(spark, settings, rewrite_every=3, fold_every=3)
    metrics.load(
        frame(
            spark, schemas.TRIP_SCHEMA, [trip("T1", "D0", 9.0), trip("T2", "D9", 1.0)]
        )
    )
    base_table = metric_table(spark, settings.folder(REVISED_METRICS), DRIVER_METRICS)
    stored_driver_ids = []
    for step in (1, 2, 3):
        inbox.add_trips(
            with_delivery_defaults(
                [trip("T1", f"D{step}", float(step))], first_offset=step
            )
        )
        metrics.start(inbox.trips(spark)).wait()
        assert drivers(UpsertMetrics(spark, settings)) == [
            (f"D{step}", 1, step),
            ("D9", 1, 1.0),
        ]
        stored_driver_ids.append(
            collect_sorted_tuples(base_table.read(), "driver_id")[0]
        )
    assert stored_driver_ids == [("D0",), ("D0",), ("D3",)]


def test_stream_requires_loaded_history_and_matching_checkpoint(spark, inbox, settings):
    metrics = UpsertMetrics(spark, settings)
    with pytest.raises(ValueError, match="history"):
        metrics.start(inbox.trips(spark))
    metrics.load(frame(spark, schemas.TRIP_SCHEMA, []))
    for offset in range(2):
        inbox.add_trips(with_delivery_defaults([trip(None, "D1", 1.0)], offset))
        metrics.start(inbox.trips(spark)).wait()
    other_settings = replace(
        settings, checkpoint_root=settings.folder("other-checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="doesn't belong"):
        UpsertMetrics(spark, other_settings).start(inbox.trips(spark)).wait()
    assert drivers(metrics) == [("D1", 2, 2.0)]


def test_only_duplicate_trip_ids_are_shuffled_and_compared(spark, monkeypatch):
    compared_ids = []

    def spy_latest_per_key(df, *args, latest_per_key=revisions.latest_per_key):
        compared_ids.extend(collect_sorted_tuples(df, "trip_id"))
        return latest_per_key(df, *args)

    monkeypatch.setattr(revisions, "latest_per_key", spy_latest_per_key)
    history_df = frame(
        spark, schemas.TRIP_SCHEMA, [trip("T0", "D0", 9.0), trip("T0", "D9", 9.0)]
    )
    batch_df = trips_frame(spark, [trip(f"T{i}", "D1", 1.0) for i in [*range(200), 7]])
    changelog_df = revisions.compute_changelog(
        batch_df, revisions.history_to_versions(history_df)
    )
    assert compared_ids == [("T0",), ("T7",), ("T7",)]
    weights_df = changelog_df.groupBy("driver_id").agg(F.sum("weight"))
    assert collect_sorted_tuples(weights_df) == [("D0", -1), ("D1", 200), ("D9", -1)]


def test_false_positive_duplicates_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS", 1)
    trip_ids = [*(f"T{i}" for i in [*range(300), *range(100)]), None, None]
    journal_df = revisions.history_to_versions(
        frame(spark, schemas.TRIP_SCHEMA, [trip("T999", "D0", 9.0)])
    )
    changelog_df = revisions.compute_changelog(
        trips_frame(spark, [trip(x, "D1", 1.0) for x in trip_ids]), journal_df
    )
    assert collect_sorted_tuples(changelog_df, "offset_id", "weight") == [
        (offset, 1) for offset in range(100, 402)
    ]


def test_correction_uses_one_shuffle_and_preserves_unaffected_rows(
    spark, small_tasks, capsys
):
    def aggregate_trips(trips: list[dict]):
        versions_df = revisions.history_to_versions(
            frame(spark, schemas.TRIP_SCHEMA, trips)
        )
        return revisions.compute_partial_sums(versions_df, DRIVER_METRICS)

    initial_sums_df = aggregate_trips([trip(None, f"D{i}", 1.0) for i in range(3000)])
    stored_df = revisions.finalize_window_metrics(initial_sums_df, DRIVER_METRICS)
    # No sum produces this sentinel value, so any row that still has it was not recomputed.
    stored_df = materialize(stored_df.withColumn("total_revenue", lit(-1.0)))
    delta_df = aggregate_trips(
        [trip(None, "D1", 2.0)] * 2000 + [trip(None, "new", 5.0)]
    )
    assert delta_df.count() == 2
    result_df = revisions.corrected(stored_df, delta_df, DRIVER_METRICS)
    capsys.readouterr()
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    changed = collect_sorted_tuples(
        result_df.filter("total_revenue != -1"),
        "driver_id",
        "trip_count",
        "total_revenue",
    )
    assert (
        changed == [("D1", 2001, 4001.0), ("new", 1, 5.0)] and result_df.count() == 3001
    )
