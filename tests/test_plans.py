"""Check the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from curbflow.jobs import all_jobs
from tests.support import sample_data_dir

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain_job(name: str, data: str | None = None) -> str:
        result_df = JOBS[name](spark, data or sample_data_dir("sf0.001"))
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    operators = parse_plan_operators(plan_of("top_drivers_daily"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "segment_driver",
        "history_reconcile",
        "late_trips_audit",
        "driver_overlaps",
        "poolable_trips",
        "location_demand_series",
        "demand_forecast",
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(plan_of, name):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name", ["driver_shifts", "poolable_trips"])
def test_splitting_hot_keys_adds_no_scan_or_shuffle_of_trips(
    small_pieces, awkward_data, plan_of, name
):
    operators = parse_plan_operators(plan_of(name, awkward_data))
    broadcasts = operators.count("BroadcastExchange")
    assert (
        broadcasts > 0
        and operators.count("Scan") == 1 + broadcasts
        and operators.count("Exchange") <= 2
    )


def test_revenue_cube_passenger_shuffle_partitions_scale_with_input(
    small_tasks, plan_of
):
    partition_counts = []
    for scale in ("sf0.001", "sf0.01"):
        plan = plan_of("revenue_cube", sample_data_dir(scale))
        (count,) = re.findall(r"hashpartitioning\(passenger_id#\d+, (\d+)\)", plan)
        partition_counts.append(int(count))
        # Rows are expanded to every cube level only after the last shuffle on passenger_id.
        assert not re.search(r"hashpartitioning\(passenger_id#.*level#", plan)
        assert parse_plan_operators(plan).count("Expand") == 1
    assert partition_counts[1] > 5 * partition_counts[0]


def test_heavy_hitter_sketches_are_merged_in_two_levels(plan_of):
    assert parse_plan_operators(plan_of("approx_heavy_hitters")).count("Exchange") == 2
