"""Settle each day's driver revenue once, posting later revisions as adjustments.

Each daily close commits its settlements together with the state the next one needs: the current
version of each processed trip, the balance of each settled driver, the pending deliveries whose
date has not ended, and the input receipts. A close never reads earlier settlements.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from curbflow.functions.amounts import Amount, total
from curbflow.operators.clustered import cluster_by, filter_by_ids
from curbflow.operators.frames import union_all
from curbflow.operators.latest import latest_per_key
from curbflow.plans.trips import ARRIVAL_ORDER
from curbflow.session import materialize, release_materialized
from curbflow.sources.increments import IncrementalAggregateTable
from curbflow.sources.receipts import RECEIPTS, fold_receipts, unmerged

STANDING = "standing"
BALANCES = "balances"
WAITING = "waiting"

_DATE = "settlement_date"
_VERSION_COLUMNS = [*ARRIVAL_ORDER, "driver_id", "price"]
_SETTLEMENT_COLUMNS = [
    _DATE,
    "driver_id",
    "new_trips",
    "new_revenue",
    "adjustment",
    "balance",
]
_EPOCH = date(1970, 1, 1)


class UnsettledCounts(NamedTuple):
    """Counts of new deliveries with no trip id (`unidentified`) and all pending ones (`waiting`)."""

    unidentified: int
    waiting: int


def open_settlement_table(
    spark: SparkSession, path: str, compact_every: int = 30
) -> IncrementalAggregateTable:
    """Open the settlement table. Compaction only rewrites the settlements into fewer files."""
    compaction_fns = {
        RECEIPTS: fold_receipts,
        STANDING: lambda df: cluster_by(
            latest_per_key(df, ["trip_id"], ARRIVAL_ORDER), "trip_id"
        ),
        BALANCES: _get_latest_balances,
    }
    return IncrementalAggregateTable(
        spark, path, lambda rows: rows, compact_every, side_folds=compaction_fns
    )


def close_days(
    trips: DataFrame, ledger: IncrementalAggregateTable, ended: date | None = None
) -> UnsettledCounts:
    """Ingest deliveries not yet in the ledger and settle their dates up to and including `ended`.

    Deliveries for later dates stay pending until a run can close those dates, so this can run at
    any time, on the full feed or any subset. A late delivery whose date is already closed is posted
    to the first open date. Without `ended`, the cutoff is the earlier of yesterday (UTC) and the
    latest arrival date; an explicit `ended` is capped at the day after the latest arrival.
    """
    last_closed_day, max_arrival_day = (
        json.loads(ledger.last()[1]) if ledger.last() else (None, None)
    )
    with unmerged(trips, ledger) as batch:
        arrival_days = [(day - _EPOCH).days for day in batch.dates] + [
            max_arrival_day
        ] * (max_arrival_day is not None)
        max_arrival_day = max(arrival_days, default=None)
        candidates = batch.rows.select("trip_id", *_VERSION_COLUMNS)
        candidates = (
            candidates.union(ledger.newest(WAITING))
            if ledger.next_number()
            else candidates
        )
        settlement_day = greatest(
            unix_date(to_date("arrived_at")), lit(last_closed_day).cast("int") + 1
        )
        has_trip_id = col("trip_id").isNotNull()
        is_due = settlement_day <= _last_closable_day(max_arrival_day, ended)
        last_closed_day, *unsettled_counts = candidates.agg(
            coalesce(
                F.max(when(has_trip_id & is_due, settlement_day)), lit(last_closed_day)
            ),
            count_if(~has_trip_id),
            count_if(has_trip_id & ~is_due),
        ).first()
        metadata = json.dumps([last_closed_day, max_arrival_day])
        if batch.dates or not ledger.last() or metadata != ledger.last()[1]:
            due = candidates.filter(has_trip_id & is_due).withColumn(
                _DATE, date_from_unix_date(settlement_day)
            )
            side_tables = {
                RECEIPTS: batch.receipts,
                WAITING: candidates.filter(has_trip_id & ~is_due),
            }
            _settle(due, ledger, metadata, side_tables)
    return UnsettledCounts(*unsettled_counts)


def _last_closable_day(max_arrival_day: int | None, ended: date | None) -> int:
    """Return the settlement cutoff. Both it and `max_arrival_day` are days since the Unix epoch."""
    if ended:
        return min((ended - _EPOCH).days, (max_arrival_day or 0) + 1)
    return min(
        (datetime.now(timezone.utc).date() - _EPOCH).days - 1, max_arrival_day or 0
    )


def _settle(
    due: DataFrame,
    ledger: IncrementalAggregateTable,
    metadata: str,
    side_tables: dict[str, DataFrame],
) -> None:
    daily_versions = materialize(latest_per_key(due, ["trip_id", _DATE], ARRIVAL_ORDER))
    # State from earlier closes has a null settlement date, so it sorts first in each window.
    prior_versions, opening_balances = [], []
    if ledger.next_number():
        stored_versions = filter_by_ids(
            ledger.unfolded(STANDING), daily_versions, "trip_id"
        )
        prior_versions = [latest_per_key(stored_versions, ["trip_id"], ARRIVAL_ORDER)]
        opening_balances = [
            ledger.read(BALANCES).select("driver_id", col("held").alias("moved"))
        ]
    entries = union_all(
        [
            _build_ledger_entries(union_all([daily_versions, *prior_versions])),
            *opening_balances,
        ]
    )
    running_balance = Amount.stored("moved").sum(
        Window.partitionBy("driver_id").orderBy(_DATE)
    )
    settled = materialize(
        entries.select("*", running_balance.as_column("held")).dropna(subset=_DATE)
    )
    ledger.add(
        ledger.next_number(),
        settled.withColumn("balance", Amount.stored("held").number()).select(
            _SETTLEMENT_COLUMNS
        ),
        metadata,
        **{
            STANDING: daily_versions.drop(_DATE),
            BALANCES: _get_latest_balances(settled),
            **side_tables,
        },
    )
    release_materialized(daily_versions, settled)


def _get_latest_balances(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows.select("driver_id", _DATE, "held"), ["driver_id"], [_DATE]
    )


def _build_ledger_entries(versions: DataFrame) -> DataFrame:
    """Credit each trip's current version, reverse its previous one, and sum by date and driver."""
    # Each trip has at most one row per date here, even if it was delivered multiple times.
    trip_window = Window.partitionBy("trip_id").orderBy(_DATE)
    latest_version = F.max(struct(*_VERSION_COLUMNS))
    previous, current = (
        latest_version.over(trip_window.rowsBetween(Window.unboundedPreceding, n))
        for n in (-1, 0)
    )
    changes = versions.select(
        _DATE, previous.alias("before"), current.alias("now")
    ).dropna(subset=_DATE)
    is_new = isnull("before")
    credit = struct("now.driver_id", "now.price", is_new.alias("is_new"))
    reversal = struct(
        col("before.driver_id"),
        (-col("before.price")).alias("price"),
        is_new.alias("is_new"),
    )
    postings = inline(when(is_new, array(credit)).otherwise(array(credit, reversal)))
    return (
        changes.select(_DATE, postings)
        .groupBy(_DATE, "driver_id")
        .agg(
            count_if("is_new").alias("new_trips"),
            total(when(col("is_new"), col("price"))).alias("new_revenue"),
            total(when(~col("is_new"), col("price"))).alias("adjustment"),
            Amount.of("price").sum().as_column("moved"),
        )
    )
