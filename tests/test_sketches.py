"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest

from curbflow.jobs import reports
from curbflow.plans import sketches
from curbflow.sources.tables import read_table
from tests.support import diff_tables, run_sql, sample_data_dir, collect_sorted_tuples


@pytest.fixture(params=["sf0.1", "awkward"])
def data(request, awkward_data) -> str:
    return (
        awkward_data if request.param == "awkward" else sample_data_dir(request.param)
    )


def exact(data_dir: str, sql: str, key_length: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def is_close(estimate: int, truth: int) -> bool:
    return (
        estimate == 0 if truth == 0 else abs(estimate - truth) <= max(3, 0.05 * truth)
    )


def test_active_users(spark, data):
    expected = exact(
        data,
        """SELECT if(grouping(start_location_id) = 1, 'all', 'origin'), day, start_location_id,
             count(*), count(DISTINCT passenger_id), count(DISTINCT driver_id)
           FROM (SELECT *, start_time::DATE AS day FROM trips WHERE start_time IS NOT NULL)
           GROUP BY GROUPING SETS ((day, start_location_id), (day))""",
        key_length=3,
    )
    actual = collect_sorted_tuples(reports.approx_active_users(spark, data))
    assert len(actual) == len(expected)
    for *key, trip_count, passenger_count, driver_count in actual:
        assert trip_count == expected[tuple(key)][0]
        assert all(
            map(is_close, (passenger_count, driver_count), expected[tuple(key)][1:])
        )


def test_estimates_ignore_duplicates_and_row_order(spark):
    trips_df = read_table(spark, sample_data_dir("sf0.1"), "trips")
    base_df = trips_df.coalesce(1)
    doubled_df = trips_df.union(trips_df).repartition(5, "price")
    assert (
        diff_tables(
            *(
                sketches.estimate_active_users(df).drop("trip_count")
                for df in (base_df, doubled_df)
            )
        )
        == ""
    )
    weekly_dfs = (
        sketches.estimate_weekly_reach(sketches.daily_reach(df))
        for df in (base_df, doubled_df)
    )
    assert diff_tables(*(df.drop("week_trips") for df in weekly_dfs)) == ""


def test_weekly_reach(spark, data):
    expected = exact(
        data,
        """WITH kept AS (
             SELECT start_location_id AS origin, start_time::DATE AS day, passenger_id FROM trips
             WHERE origin IS NOT NULL AND day IS NOT NULL AND passenger_id IS NOT NULL)
           SELECT d.origin, d.day, count(DISTINCT k.day), count(*), count(DISTINCT passenger_id)
           FROM (SELECT DISTINCT origin, day FROM kept) d
           JOIN kept k ON k.origin = d.origin AND d.day - k.day BETWEEN 0 AND 6 GROUP BY 1, 2""",
        key_length=2,
    )
    actual = collect_sorted_tuples(reports.approx_weekly_reach(spark, data))
    assert len(actual) == len(expected)
    for *key, day_count, trip_count, passenger_count in actual:
        assert (day_count, trip_count) == expected[tuple(key)][:2]
        assert is_close(passenger_count, expected[tuple(key)][2])


def test_daily_quantiles(spark, data):
    expected = exact(
        data,
        """SELECT start_time::DATE, measure, list(value ORDER BY value)
           FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(start_time)) / 1e6 AS lag_seconds
                 FROM trips)
           UNPIVOT (value FOR measure IN (price, distance_km, duration_min, lag_seconds))
           WHERE start_time IS NOT NULL AND isfinite(value) GROUP BY 1, 2""",
        key_length=2,
    )
    actual = collect_sorted_tuples(reports.approx_trip_quantiles(spark, data))
    assert len(actual) == len(expected)
    for day, measure, count, min_value, max_value, *estimates in actual:
        (values,) = expected[day, measure]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((q - 0.002) * count)
            max_rank = math.ceil((q + 0.002) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_heavy_hitters(spark, data):
    expected = exact(
        data,
        """SELECT kind, value, count(*)
           FROM (SELECT driver_id AS driver, passenger_id AS passenger,
                   start_location_id || '>' || end_location_id AS route FROM trips)
           UNPIVOT (value FOR kind IN (driver, passenger, route)) GROUP BY 1, 2""",
        key_length=2,
    )
    total = run_sql(data, "FROM trips").num_rows
    actual = collect_sorted_tuples(reports.approx_heavy_hitters(spark, data))
    assert {row[:2] for row in actual} >= {
        key for key, (n,) in expected.items() if n >= 0.005 * total
    }
    for kind, value, estimate, reported_total in actual:
        (count,) = expected[kind, value]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
        assert reported_total == total
