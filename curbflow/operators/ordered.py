"""Skew-safe running totals and lag/lead lookups that never sort a hot key in a single task.

`Window.partitionBy(key).orderBy(time)` sends all rows of a key to one task, or the whole table
if there is no key. `OrderedScan` splits each hot key into blocks of consecutive rows at sampled
boundaries. The window is evaluated within each block, then combined with one partial aggregate
per other block. Without hot keys, this reduces to a plain window. Each sort holds a task's rows
in memory until the task ends, so the task count scales with the row count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType
from pyspark.sql.window import WindowSpec

from curbflow.operators.frames import join_on
from curbflow.operators.skew import (
    SAMPLES_PER_SPLIT,
    key_hash,
    sample_for_splits,
    repartition_by_size,
)
from curbflow.session import materialize

_HASH = "_key_hash"
_BLOCK = "_block"
_POSITION = "_position"


def _earlier(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Reverse the sort order, since Spark recomputes an unbounded-following frame for every row.
    return group.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _null_safe_add(carried: Column, local: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(local, lit(0))


@dataclass(frozen=True)
class ScanAggregate:
    """A window aggregate over a key's rows, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> ScanAggregate:
    """Sum over the key's preceding rows, giving 0 for the first row."""
    return ScanAggregate(value, F.sum, _earlier, _null_safe_add)


def sum_overall(value: Column | str) -> ScanAggregate:
    """Sum over all rows of the key."""
    return ScanAggregate(value, F.sum, _unbounded_window, coalesce)


def max_before(value: Column | str) -> ScanAggregate:
    """Take the max over preceding rows. Acts as `lag` on a struct led by the order columns."""
    return ScanAggregate(value, F.max, _earlier, greatest)


def min_after(value: Column | str) -> ScanAggregate:
    """Take the min over following rows. Acts as `lead` on a struct led by the order columns."""
    return ScanAggregate(value, F.min, _following_rows_window, least)


@dataclass(frozen=True)
class OrderedScan:
    """Compute window aggregates over rows partitioned by `keys` and sorted by `order`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _split_hashes: tuple[int, ...]
    _count: int
    _shuffled: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedScan:
        """Build a scan. `order` must name non-null numbers or timestamps, jointly unique per key."""
        df = materialize(df.withColumn(_HASH, key_hash(keys)))
        position = [col(_HASH), *(_to_numeric(df, name) for name in order)]
        position = [value.alias(f"p{index}") for index, value in enumerate(position)]
        split_points = _choose_split_points(sample_for_splits(df.select(*position)))
        split_hashes = tuple(sorted({point[0] for point in split_points}))
        blocks = _with_block_index(
            df.withColumn(_POSITION, struct(*position)), split_points, split_hashes
        )
        return cls(
            blocks.drop(_POSITION), tuple(keys), tuple(order), split_hashes, df.count()
        )

    def add(self, **aggregates: ScanAggregate) -> OrderedScan:
        """Add one column per aggregate. Later calls can use them without another shuffle."""
        key_cols, df = [_HASH, *self._keys], self._rows
        if not self._shuffled:
            df = repartition_by_size(df, self._count, *key_cols, _BLOCK)
        if self._split_hashes:
            # There are at most a few thousand blocks, so their summaries are safe to broadcast.
            # Materialize them, or each later call would plan all earlier calls twice.
            carries = broadcast(materialize(self._carries(aggregates)))
            df = join_on(df, carries, [*key_cols, _BLOCK], "left")
            carried = {name: col(f"_carried_{name}") for name in aggregates}
        else:
            carried = dict.fromkeys(aggregates, lit(None))
        block_window = Window.partitionBy(*key_cols, _BLOCK)
        columns = {
            name: agg.combine(
                carried[name],
                agg.aggregate(agg.value).over(agg.frame(block_window, self._order)),
            )
            for name, agg in aggregates.items()
        }
        df = df.withColumns(columns).drop(*(f"_carried_{name}" for name in aggregates))
        return replace(self, _rows=df, _shuffled=True)

    def rows(self) -> DataFrame:
        return self._rows.drop(_HASH, _BLOCK)

    def _carries(self, aggregates: dict[str, ScanAggregate]) -> DataFrame:
        """Compute the cross-block value of every aggregate for each block of a split key."""
        key_cols = [_HASH, *self._keys]
        summaries = (
            self._rows.filter(col(_HASH).isin(*self._split_hashes))
            .groupBy(*key_cols, _BLOCK)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        key_window = Window.partitionBy(*key_cols)
        carries = [
            agg.aggregate(name)
            .over(agg.frame(key_window, [_BLOCK]))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return summaries.select(*key_cols, _BLOCK, *carries)


def _to_numeric(df: DataFrame, name: str) -> Column:
    is_timestamp = df.schema[name].dataType == TimestampType()
    return unix_micros(name) if is_timestamp else col(name)


def _choose_split_points(sample: list[tuple]) -> list[tuple]:
    """Return sorted positions (key hash first) that split hot keys into task-sized blocks."""
    split_points, index_in_key = [], 0
    previous_hash = None
    for position in sorted(sample):
        index_in_key = index_in_key + 1 if position[0] == previous_hash else 0
        previous_hash = position[0]
        if index_in_key and index_in_key % SAMPLES_PER_SPLIT == 0:
            split_points.append(position)
    return split_points


def _with_block_index(
    df: DataFrame, split_points: list[tuple], split_hashes: Sequence[int]
) -> DataFrame:
    """Index each row of a split key by counting split points at or before it (binary search)."""
    df = df.withColumn(_BLOCK, lit(0))
    if not split_points:
        return df
    position_type = df.schema[_POSITION].dataType
    points_json = json.dumps(
        [dict(zip(position_type.names, point)) for point in split_points]
    )
    boundaries = from_json(lit(points_json), f"array<{position_type.simpleString()}>")
    is_split = col(_HASH).isin(*split_hashes)
    block = col(_BLOCK)
    for bit in reversed(range(len(split_points).bit_length())):
        in_upper_half = is_split & (
            get(boundaries, block + (2**bit - 1)) <= col(_POSITION)
        )
        df = df.withColumn(_BLOCK, when(in_upper_half, block + 2**bit).otherwise(block))
    return df
