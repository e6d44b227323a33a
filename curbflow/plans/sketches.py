"""Approximate aggregates from mergeable sketches, whose memory doesn't grow with the trip count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)

from curbflow.functions.amounts import finite
from curbflow.functions.times import SECOND, micros_between
from curbflow.operators.frames import all_present
from curbflow.schemas import ROUTE_KEYS
from curbflow.session import shuffle_partitions

# 2^14 HyperLogLog registers: a standard error of 0.8%, in at most 16 kB per sketch.
_LOG2_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# A frequent-items sketch of this size overcounts by at most 3.5 / 2^14 of all rows.
_TRACKED_ITEMS = 10_000


def estimate_active_users(trips: DataFrame) -> DataFrame:
    """Estimate distinct passengers and drivers per date and origin, and per date overall."""
    per_origin = (
        trips.filter(col("start_time").isNotNull())
        .groupBy(to_date("start_time").alias("trip_date"), "start_location_id")
        .agg(
            count("*").alias("trips"),
            _build_hll_sketch("passenger_id").alias("passengers"),
            _build_hll_sketch("driver_id").alias("drivers"),
        )
    )
    scope = when(grouping("start_location_id") == 1, "all").otherwise("origin")
    return (
        per_origin.groupingSets(
            [["trip_date", "start_location_id"], ["trip_date"]],
            "trip_date",
            "start_location_id",
        )
        .agg(
            scope.alias("scope"),
            F.sum("trips").alias("trip_count"),
            _estimate_distinct_count("passengers").alias("passengers"),
            _estimate_distinct_count("drivers").alias("drivers"),
        )
        .select(
            "scope",
            "trip_date",
            "start_location_id",
            "trip_count",
            "passengers",
            "drivers",
        )
    )


def daily_reach(trips: DataFrame) -> DataFrame:
    """Compute the trip count and an HLL sketch of passengers per origin and date."""
    return (
        trips.filter(all_present("start_time", "start_location_id", "passenger_id"))
        .groupBy("start_location_id", to_date("start_time").alias("trip_date"))
        .agg(
            count("*").alias("trips"),
            _build_hll_sketch("passenger_id").alias("passengers"),
        )
    )


def add_daily_reach(parts: DataFrame) -> DataFrame:
    """Merge `daily_reach` output from any number of increments into one row per origin and date."""
    return parts.groupBy("start_location_id", "trip_date").agg(
        F.sum("trips").alias("trips"), hll_union_agg("passengers").alias("passengers")
    )


def estimate_weekly_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct passengers over the trailing `days`, using only `daily_reach` output."""
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("start_location_id", date_add("trip_date", "age").alias("trip_date"))
        .agg(
            count("*").cast("int").alias("active_days"),
            F.sum("trips").alias("week_trips"),
            _estimate_distinct_count("passengers").alias("week_passengers"),
            F.min("age").alias("newest"),
        )
        .filter(col("newest") == 0)
        .drop("newest")
    )


def estimate_daily_quantiles(trips: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate p50, p90 and p99 per date and measure."""
    measures = {
        "price": finite("price"),
        "distance_km": finite("distance_km"),
        "duration_min": finite("duration_min"),
        "lag_seconds": micros_between("start_time", "arrived_at") / SECOND,
    }
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

    def build_summary(name: str, value: Column) -> Column:
        estimates = percentile_approx(
            value, list(quantiles.values()), _QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("measure"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                get(estimates, index).alias(label)
                for index, label in enumerate(quantiles)
            ),
        )

    return (
        trips.filter(col("start_time").isNotNull())
        .groupBy(to_date("start_time").alias("trip_date"))
        .agg(
            array(*(build_summary(*measure) for measure in measures.items())).alias(
                "summaries"
            )
        )
        .select("trip_date", inline("summaries"))
        .filter(col("value_count") > 0)
    )


def find_heavy_hitters(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every driver, passenger and route with at least `min_share` of all rows, in one pass.

    The sketch never undercounts, so there are no false negatives. Keys slightly below the
    threshold may appear as false positives.
    """
    origin, destination = (col(name).cast("string") for name in ROUTE_KEYS)
    keys = {
        "driver": col("driver_id"),
        "passenger": col("passenger_id"),
        "route": concat(origin, lit(">"), destination),
    }
    # Upper bound on the keys that can reach `min_share`, plus one for null, which is also counted.
    top_k = lit(2 * math.ceil(1 / min_share) + 1)
    max_tracked = lit(_TRACKED_ITEMS)
    # Merge sketches in two stages so that no task receives one from every input partition.
    num_groups = math.isqrt(shuffle_partitions(trips.sparkSession)) + 1
    partial_sketches = (
        trips.withColumn("group", spark_partition_id() % num_groups)
        .groupBy("group")
        .agg(
            count("*").alias("total_trips"),
            *(
                call_function("approx_top_k_accumulate", key, max_tracked).alias(kind)
                for kind, key in keys.items()
            ),
        )
    )
    merged_sketches = (
        call_function("approx_top_k_combine", col(kind), max_tracked) for kind in keys
    )
    # Spark can't combine zero sketches. Grouping by a constant key skips that on empty input.
    top_items = partial_sketches.groupBy(col("group") >= 0).agg(
        F.sum("total_trips").alias("total_trips"),
        *(
            call_function("approx_top_k_estimate", sketch, top_k).alias(kind)
            for kind, sketch in zip(keys, merged_sketches)
        ),
    )
    return (
        top_items.unpivot("total_trips", list(keys), "kind", "leaders")
        .select(
            "kind",
            inline("leaders").alias("key_value", "estimated_trips"),
            "total_trips",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_trips") / col("total_trips") >= min_share)
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the ids because the sketch ignores the empty string, which is a valid id.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG2_REGISTERS
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    # An unmerged sketch's estimate depends on input order. The self-union makes it deterministic.
    merged = hll_union_agg(sketch_column)
    return hll_sketch_estimate(hll_union(merged, merged))
