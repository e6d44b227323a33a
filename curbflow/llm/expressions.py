"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    percentile_approx,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

_MIN_QUANTILE_ACCURACY = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def short_digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 digest of `text`."""
    return unhex(substring(sha2(text, 256), 1, 32))


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], which is empty when `count` is 0."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def running_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return _prefix_scan(
        numbers, lambda current, previous: current + coalesce(previous, lit(0))
    )


def running_maxima(numbers: Column) -> Column:
    """Return the inclusive cumulative maxima of an array."""
    return _prefix_scan(numbers, greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Run a Hillis-Steele scan in O(n log n). Appending one element at a time would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(acc, lambda x, i: combine(x, get(acc, i - stride)))

    def levels(values: Column) -> Column:
        return indices(ceil(log2(size(values) + 1)).cast("int"))

    return let(numbers, lambda values: aggregate(levels(values), values, scan_step))


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending bounds that split `column` into up to `num_ranges` similarly sized ranges.
    Each range covers (previous bound, bound], and the last bound is the column's maximum.
    """
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    accuracy = max(_MIN_QUANTILE_ACCURACY, 10 * num_ranges)
    bounds, maximum = df.agg(
        percentile_approx(column, quantiles, accuracy), F.max(column)
    ).first()
    return [] if maximum is None else sorted({*bounds, maximum})


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` literal that is sent to the JVM in a single call."""
    return from_json(lit(str([int(value) for value in values])), "array<long>")


def range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending `bounds` less than `value` using binary search. Returns 0 for null."""
    bounds_array = long_array(bounds)
    steps = array(
        *(lit(2**bit) for bit in reversed(range(len(bounds).bit_length() or 1)))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
