"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from curbflow.operators.ordered import OrderedScan, sum_before, sum_overall

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return, per key, `value_count` and the value at rank ceil(q * count) for each quantile q.

    Values must be finite. Spark's exact percentile buffers a group's values in memory; this
    counts equal values before the shuffle and accumulates the counts with an `OrderedScan`.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_equal"))
    ranked = (
        OrderedScan.of(counts, keys, [value_col])
        .add(_smaller=sum_before("_equal"), value_count=sum_overall("_equal"))
        .rows()
    )
    cumulative_count = col("_smaller") + col("_equal")
    quantile_exprs = [
        F.min(
            when(
                cumulative_count * q.denominator >= col("value_count") * q.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *quantile_exprs
    )
