"""Test five-minute window metrics against hand-checked rows and exact Decimal arithmetic."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from curbflow import schemas
from curbflow.functions import amounts
from curbflow.plans.metrics import compute_window_metrics
from curbflow.schemas import (
    DRIVER_METRICS,
    METRIC_TABLES,
    PASSENGER_METRICS,
    ROUTE_METRICS,
)
from tests.support import INF, NAN, at, frame, trips_frame, collect_sorted_tuples

COLUMNS = (
    "driver_id",
    "passenger_id",
    "start_time",
    *schemas.ROUTE_KEYS,
    "distance_km",
    "duration_min",
    "price",
)
TRIPS = [
    ("D1", "P1", at("00:00"), 0, 2, 1.5, 10.0, 12.5),
    ("D1", "P1", at("00:04:59.999"), 0, 2, 2.25, 10.15, 7.25),
    ("D1", "P2", at("00:05"), 2, 0, 4.0, 20.0, 30.0),
    ("D1", "P2", at("00:05"), 2, 0, 4.0, 20.0, 30.0),
    ("D2", "P2", at("00:06"), 2, 0, None, NAN, INF),
    (None, "P3", at("00:07"), 1, 1, 3.0, 6.0, -9.005),
    ("D2", "P3", None, 1, 1, 3.0, 6.0, 9.0),
]
FIRST = (at("00:00"), at("00:05"))
SECOND = (at("00:05"), at("00:10"))
EXPECTED = {
    DRIVER_METRICS: [
        (None, 1, 6.0, 3.0, -9.01, *SECOND),
        ("D1", 2, 10.08, 3.75, 19.75, *FIRST),
        ("D1", 2, 20.0, 8.0, 60.0, *SECOND),
        ("D2", 1, None, None, None, *SECOND),
    ],
    PASSENGER_METRICS: [
        ("P1", 2, 10.08, 3.75, 19.75, *FIRST),
        ("P2", 3, 20.0, 8.0, 60.0, *SECOND),
        ("P3", 1, 6.0, 3.0, -9.01, *SECOND),
    ],
    ROUTE_METRICS: [
        (0, 2, 2, 1.88, 19.75, *FIRST),
        (1, 1, 1, 3.0, -9.01, *SECOND),
        (2, 0, 3, 4.0, 60.0, *SECOND),
    ],
}
AMOUNT_SCHEMA = schemas.struct_of(group=schemas.INT, value=schemas.DOUBLE)


@pytest.mark.parametrize("table", METRIC_TABLES, ids=lambda table: table.name)
def test_window_metrics_handle_boundaries_rounding_ties_nulls_and_duplicates(
    spark, table
):
    metrics_df = compute_window_metrics(
        trips_frame(spark, (dict(zip(COLUMNS, row)) for row in TRIPS)), table
    )
    assert metrics_df.dtypes == frame(spark, table.schema, []).dtypes
    assert collect_sorted_tuples(metrics_df) == EXPECTED[table]


def aggregate_amounts(spark, rows: list[dict]) -> list[tuple]:
    measures = (
        amounts.total("value"),
        amounts.rounded_total("value"),
        amounts.rounded_mean("value"),
    )
    agg_exprs = (measure.alias(f"m{index}") for index, measure in enumerate(measures))
    return collect_sorted_tuples(
        frame(spark, AMOUNT_SCHEMA, rows)
        .repartition(5, "value")
        .groupBy("group")
        .agg(*agg_exprs)
    )


def test_sums_and_means_match_decimal_arithmetic_exactly(spark):
    rng = random.Random(4)
    groups = defaultdict(list)
    for _ in range(30_000):
        scale = rng.choice([2, 3, 3, 7])
        bound = (
            rng.choice([1, 100, 10**6, 10 ** (14 - scale) if scale < 7 else 1])
            * 10**scale
        )
        value = Decimal(rng.randrange(-bound, bound, 5)).scaleb(-scale)
        groups[rng.randrange(10_000)].append(value)

    def round_half_up(value: Decimal, places: int) -> Decimal:
        return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)

    expected = []
    for group, values in sorted(groups.items()):
        total = sum(round_half_up(value, 6) for value in values)
        results = (
            total,
            round_half_up(total, 2),
            round_half_up(total / len(values), 2),
        )
        expected.append((group, *map(float, results)))
    rows = [
        {"group": group, "value": float(v)}
        for group, values in groups.items()
        for v in values
    ]
    assert aggregate_amounts(spark, rows) == expected


def test_extreme_values_aggregate_without_overflow(spark):
    ((_, *results),) = aggregate_amounts(
        spark, [{"group": 1, "value": v} for v in (1e300, 3e300)]
    )
    assert results == pytest.approx([4e300, 4e300, 2e300], rel=1e-12)


def test_large_group_aggregates_without_precision_loss(spark):
    df = spark.range(30_000_000).select(lit(1234.567891).alias("value"))
    result_df = df.agg(
        amounts.total("value").alias("sum"), amounts.rounded_mean("value").alias("mean")
    )
    assert collect_sorted_tuples(result_df) == [(37_037_036_730.0, 1234.57)]


@pytest.mark.parametrize("huge", [1e15, 1e20])
def test_aggregates_avoid_catastrophic_cancellation_in_any_order(spark, huge):
    orderings = enumerate(itertools.permutations([huge, 0.05, -huge]))
    rows = [
        {"group": group, "value": value}
        for group, values in orderings
        for value in values
    ]
    assert aggregate_amounts(spark, rows) == [
        (group, 0.05, 0.05, 0.02) for group in range(6)
    ]
