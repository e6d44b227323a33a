"""Upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbflow.operators.frames import join_on
from curbflow.operators.skew import skew_join

ACTION_COLUMN = "action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`, replacing all target rows that have a matching key.

    `source` must have one row per key, and key comparison is null-safe. The `action` column
    records whether a row was kept, updated or inserted. Both inputs are read more than once.
    """
    unchanged = skew_join(target, source.select(*keys), keys, "anti").withColumn(
        ACTION_COLUMN, lit(KEPT)
    )
    existing_keys = (
        target.select(*keys).distinct().withColumn(ACTION_COLUMN, lit(UPDATED))
    )
    upserted = join_on(source, existing_keys, keys, "left").fillna(
        INSERTED, subset=[ACTION_COLUMN]
    )
    return unchanged.unionByName(upserted)
