"""Document fingerprints for identifying the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table of the text's paragraph digests. Its size is
bounded regardless of text length, and it can decode about 2 * `width` differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbflow.llm import bloom_tables
from curbflow.llm.expressions import let

DEFAULT_WIDTH = 16

# Each retry quadruples the width. The final width fits more paragraphs than a string can hold.
_MAX_ATTEMPTS = 15
_DIFF_TYPE = "struct<width: long, keys: array<struct<key: long, count: int>>>"


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash of each distinct non-blank line, after trimming whitespace."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda x: btrim(x, lit(" \t\v\f\r"))), ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a string fingerprint of the text's paragraph set, empty for null or blank text."""
    return bloom_tables.to_text(_table(paragraph_digests(text), width))


def diff_fingerprints(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return each `key` that differs between two fingerprints, with a `count` of 1 if removed and
    -1 if added. Returns null if there are too many to decode; compare the texts in that case.
    """
    difference = bloom_tables.subtract(
        bloom_tables.from_text(old), bloom_tables.from_text(new)
    )
    return bloom_tables.peel(difference, lit(width).cast("long"))


def compare_versions(
    df: DataFrame, old_col: str, new_cols: dict[str, str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare the text in `old_col` with the texts in other columns.

    `new_cols` maps each output column (added or replaced) to the text column to compare. Each
    result is a struct of `old_fingerprint`, `new_fingerprint`, the digests `removed` and `added`,
    `likeness` (Jaccard similarity of the paragraph sets) and the `width` that decoded successfully.

    Decoding is retried with wider tables until it succeeds. Null text is treated as empty, and two
    texts without paragraphs have a `likeness` of 1. Rows are processed independently, without a
    shuffle, and each input row, including duplicates, produces exactly one output row. Texts are
    never truncated, and columns that are not replaced pass through regardless of their names.
    """

    def build_sketch(column: str) -> Column:
        digests = paragraph_digests(col(column))
        return let(
            digests, lambda x: struct(x.alias("keys"), _table(x, width).alias("table"))
        )

    # Use separate projections so that Spark evaluates each sketch once rather than once per use.
    text_cols = list(dict.fromkeys([old_col, *new_cols.values()]))
    sketches = [
        build_sketch(column).alias(f"s{i}") for i, column in enumerate(text_cols)
    ]
    staged = df.select(struct("*").alias("row"), *sketches)
    results = [
        _diff_texts(col("s0"), col(f"s{text_cols.index(column)}"), width).alias(name)
        for name, column in new_cols.items()
    ]
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop(*new_cols).columns
    ]
    return staged.select(*passthrough_cols, *results)


def _table(keys: Column, width: int) -> Column:
    return bloom_tables.build_table(keys, lit(width).cast("long"))


def _diff_texts(old: Column, new: Column, width: int) -> Column:
    def try_decode(diff: Column, attempt_width: Column) -> Column:
        tables = [
            when(attempt_width == width, sketch["table"]).otherwise(
                bloom_tables.build_table(sketch["keys"], attempt_width)
            )
            for sketch in (old, new)
        ]
        keys = bloom_tables.peel(bloom_tables.subtract(*tables), attempt_width)
        attempt = struct(attempt_width.alias("width"), keys.alias("keys"))
        return when(diff["keys"].isNull(), attempt).otherwise(diff)

    def summarize(diff: Column) -> Column:
        removed, added = (
            sort_array(F.filter(diff["keys"], lambda x: x["count"] == sign)["key"])
            for sign in (1, -1)
        )
        total_count = size(old["keys"]) + size(new["keys"])
        diff_count = size(diff["keys"])
        return struct(
            bloom_tables.to_text(old["table"]).alias("old_fingerprint"),
            bloom_tables.to_text(new["table"]).alias("new_fingerprint"),
            removed.alias("removed"),
            added.alias("added"),
            when(total_count == 0, 1.0)
            .otherwise((total_count - diff_count) / (total_count + diff_count))
            .alias("likeness"),
            diff["width"].alias("width"),
        )

    widths = lit([width * 4**retry for retry in range(_MAX_ATTEMPTS)]).cast(
        "array<long>"
    )
    return aggregate(widths, lit(None).cast(_DIFF_TYPE), try_decode, summarize)
