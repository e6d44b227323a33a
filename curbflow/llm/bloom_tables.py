"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011) as column expressions.

A table has three subtables of `width` cells. Each 64-bit key hashes to one cell per subtable, and
each cell stores a key count, the XOR of its keys and the XOR of their checksums. Subtracting two
tables cancels all shared keys. A pure cell (one with a single key) can be decoded directly, and
removing that key from its other cells may make those pure in turn.

Tables are stored as sorted arrays of non-empty cells, so their size is O(min(keys, width)) and
every step takes O(n log n) time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    lower,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbflow.llm.expressions import indices, let

NUM_SUBTABLES = 3

_KEYS_TYPE = "array<struct<key: long, count: int>>"

# Peeling a decodable table takes about log log n rounds. A table that exceeds this limit is
# nearly full and is reported as a decoding failure.
_MAX_ROUNDS = 24


def build_table(keys: Column, width: Column) -> Column:
    """Build the cells (`cell`, `count`, `key`, `check`) for an array of distinct keys."""
    return _sum_cells(
        flatten(transform(keys, lambda key: _entries(key, lit(1), width)))
    )


def subtract(left: Column, right: Column) -> Column:
    negated = transform(
        right, lambda x: _make_cell(x["cell"], -x["count"], x["key"], x["check"])
    )
    return _sum_cells(concat(left, negated))


def peel(difference: Column, width: Column) -> Column:
    """Decode a difference into keys, with a `count` of 1 for left-only and -1 for right-only.

    Returns null if undecodable cells remain because the table width was too small.
    """

    def make_state(cells: Column, keys: Column, made_progress: Column) -> Column:
        return struct(
            cells.alias("cells"), keys.alias("keys"), made_progress.alias("going")
        )

    def remove_keys(state: Column, pure_keys: Column) -> Column:
        removals = flatten(
            transform(pure_keys, lambda x: _entries(x["key"], -x["count"], width))
        )
        cells = _sum_cells(concat(state["cells"], removals))
        return make_state(cells, concat(state["keys"], pure_keys), size(pure_keys) > 0)

    def peel_round(state: Column, _: Column) -> Column:
        pure_cells = F.filter(
            state["cells"],
            lambda x: (F.abs(x["count"]) == 1) & (x["check"] == _checksum(x["key"])),
        )
        pure_keys = transform(
            pure_cells,
            lambda x: struct(x["key"].alias("key"), x["count"].alias("count")),
        )
        peeled = let(array_distinct(pure_keys), lambda keys: remove_keys(state, keys))
        return when(state["going"] & (size(state["cells"]) > 0), peeled).otherwise(
            state
        )

    return aggregate(
        array_repeat(lit(0), _MAX_ROUNDS),
        make_state(difference, array().cast(_KEYS_TYPE), lit(True)),
        peel_round,
        lambda state: when(size(state["cells"]) == 0, state["keys"]),
    )


def to_text(table: Column) -> Column:
    """Serialize cells as comma-separated hex `cell:count:key:check`, or "" for an empty table."""
    fields = ("cell", "count", "key", "check")
    cells = transform(
        table, lambda x: concat_ws(":", *(F.hex(x[field]) for field in fields))
    )
    return lower(array_join(cells, ","))


def from_text(text: Column) -> Column:
    def parse_cell(encoded: Column) -> Column:
        values = transform(split(encoded, ":"), lambda x: conv(x, 16, -10).cast("long"))
        return let(values, lambda x: _make_cell(x[0], x[1].cast("int"), x[2], x[3]))

    return transform(array_remove(split(text, ","), ""), parse_cell)


def _checksum(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 32)


def _make_cell(cell: Column, count: Column, key: Column, checksum: Column) -> Column:
    return struct(
        cell.alias("cell"),
        count.alias("count"),
        key.alias("key"),
        checksum.alias("check"),
    )


def _entries(key: Column, count: Column, width: Column) -> Column:
    cells = (
        subtable * width + pmod(xxhash64(key, lit(subtable)), width)
        for subtable in range(NUM_SUBTABLES)
    )
    return array(*(_make_cell(cell, count, key, _checksum(key)) for cell in cells))


def _sum_cells(entries: Column) -> Column:
    """Sort and aggregate entries by cell, dropping cells that cancel to zero."""

    def merge(a: Column, b: Column) -> Column:
        key = a["key"].bitwiseXOR(b["key"])
        checksum = a["check"].bitwiseXOR(b["check"])
        return _make_cell(a["cell"], a["count"] + b["count"], key, checksum)

    def aggregate_by_cell(ordered: Column) -> Column:
        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(run_starts, run_index + 1), size(ordered))
                remaining = sequence(start + 1, end - 1)
                total = aggregate(
                    remaining, ordered[start], lambda acc, i: merge(acc, ordered[i])
                )
                return when(end - start == 1, ordered[start]).otherwise(total)

            return transform(run_starts, sum_run)

        def is_run_start(i: Column) -> Column:
            return ~ordered[i]["cell"].eqNullSafe(get(ordered, i - 1)["cell"])

        return let(F.filter(indices(size(ordered)), is_run_start), sum_runs)

    cells = let(sort_array(entries), aggregate_by_cell)
    return F.filter(
        cells, lambda x: (x["count"] != 0) | (x["key"] != 0) | (x["check"] != 0)
    )
