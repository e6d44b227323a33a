"""Track which deliveries an incremental table has merged, so each is merged exactly once.

A delivery is identified by its arrival date and `offset_id`, and its receipt is a single bit. Each
receipt row holds a bitmap of 64 consecutive offsets. Every increment commits its receipts as a side
table, so input may be out of order, overlapping, replayed or arbitrarily late. Only the receipts
in the input's date range are read; previously merged trips are never scanned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    to_date,
    unix_date,
)

from curbflow.functions.times import DAY
from curbflow.operators.clustered import cluster_by
from curbflow.operators.skew import skew_join
from curbflow.session import materialize, release_materialized
from curbflow.sources.increments import IncrementalAggregateTable

RECEIPTS = "receipts"

_DATE, _BLOCK = _KEY = ["_arrival_date", "_offset_block"]
_BLOCK_BITS = 6


@dataclass(frozen=True)
class PendingArrivals:
    """Unmerged deliveries with their `receipts` and their arrival `dates` in ascending order."""

    rows: DataFrame
    receipts: DataFrame
    dates: Sequence[date]

    def within(self, dates: Sequence[date]) -> PendingArrivals:
        """Filter to a contiguous slice of the arrival dates. The scan skips all other dates."""
        if not dates:
            return PendingArrivals(self.rows.limit(0), self.receipts.limit(0), [])
        first_day, last_day = (
            unix_date(lit(d)).cast("long") for d in (dates[0], dates[-1])
        )
        bounds = timestamp_micros(first_day * DAY), timestamp_micros(
            (last_day + 1) * DAY - 1
        )
        receipts = self.receipts.filter(col(_DATE).between(dates[0], dates[-1]))
        return PendingArrivals(
            self.rows.filter(col("arrived_at").between(*bounds)), receipts, dates
        )


def fold_receipts(receipts: DataFrame) -> DataFrame:
    """Aggregate the `RECEIPTS` side table into one bitmap per date and offset block."""
    return cluster_by(_merge_bitmaps(receipts, "bits"), *_KEY)


@contextmanager
def unmerged(
    trips: DataFrame, table: IncrementalAggregateTable
) -> Iterator[PendingArrivals]:
    """Yield the `trips` that have no receipt in `table`. Duplicates within `trips` are kept."""
    keys = {_DATE: to_date("arrived_at"), _BLOCK: shiftright("offset_id", _BLOCK_BITS)}
    keyed_df = trips.withColumns(keys)
    bits = col("bits")
    incoming_df = materialize(
        _merge_bitmaps(keyed_df.withColumn("bits", _offset_bitmask()), "bits")
    )
    if table.next_number():
        start, end = incoming_df.agg(F.min(_DATE), F.max(_DATE)).first()
        stored_df = table.unfolded(RECEIPTS).filter(
            col(_DATE).between(lit(start), lit(end))
        )
        seen_bits = coalesce("seen", lit(0))
        diff_df = materialize(
            incoming_df.join(
                _merge_bitmaps(stored_df, "seen").hint("merge"), _KEY, "left"
            ).withColumns(
                {
                    "bits": bits.bitwiseAND(bitwise_not(seen_bits)),
                    "seen": bits.bitwiseAND(seen_bits),
                }
            )
        )
    else:
        diff_df = incoming_df.withColumn("seen", lit(0))
    receipts = diff_df.filter(bits != 0).drop("seen")

    # Collect one row per date. The join is only needed if a date has both new and seen offsets.
    date_flags_df = diff_df.groupBy(_DATE).agg(
        bool_or(bits != 0), bool_or(col("seen") != 0)
    )
    overlap_by_date = {
        day: has_seen for day, has_new, has_seen in date_flags_df.collect() if has_new
    }
    pending_df = keyed_df.filter(col(_DATE).isin(list(overlap_by_date)))
    if any(overlap_by_date.values()):
        pending_df = skew_join(
            pending_df, receipts.withColumnRenamed("bits", "_new"), _KEY
        )
        pending_df = pending_df.filter(col("_new").bitwiseAND(_offset_bitmask()) != 0)
    try:
        yield PendingArrivals(pending_df.select(trips.columns), receipts, []).within(
            sorted(overlap_by_date)
        )
    finally:
        release_materialized(incoming_df, diff_df)


def _offset_bitmask() -> Column:
    bit_index = pmod("offset_id", lit(2**_BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _merge_bitmaps(receipts: DataFrame, output_col: str) -> DataFrame:
    return receipts.groupBy(_KEY).agg(bit_or("bits").alias(output_col))
