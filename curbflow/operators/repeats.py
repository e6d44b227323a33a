"""Pre-filter rows with potentially duplicate ids, without shuffling the rows themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from curbflow.session import materialize

# The bitmap is broadcast, so cap its word count regardless of how many ids are duplicated.
_WORDS = 2**20
_WORD_BITS = 6


class DuplicateIdBitmap:
    """A bitmap of ids in `new_df` that are duplicated there or also appear in `existing_df`.

    Null ids are never duplicates, and only hashes are shuffled. Bit collisions cause false
    positives, so the bitmap narrows down the rows needing an exact comparison but can't replace it.
    """

    def __init__(self, new_df: DataFrame, existing_df: DataFrame, key: str):
        self._key = key
        # Flag new rows 1 and existing rows 0, so a sum of 0 means the id is only in `existing_df`.
        ids = (
            new_df.select(key, lit(1).alias("new"))
            .union(existing_df.select(key, lit(0)))
            .dropna()
        )
        flagged_hashes = ids.groupBy(xxhash64(key).alias("hash")).agg(
            ((count("*") > 1) & (F.sum("new") > 0)).alias("repeats")
        )
        word_index, bit_mask = _place(col("hash"))
        by_word = flagged_hashes.filter("repeats").groupBy(word_index.alias("_word"))
        self._bitmap = materialize(by_word.agg(bit_or(bit_mask).alias("_bits")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible duplicates and rows whose id is definitely not in the bitmap."""
        word_index, bit_mask = _place(xxhash64(self._key))
        joined = df.join(broadcast(self._bitmap), word_index == col("_word"), "left")
        is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
        is_candidate = col(self._key).isNotNull() & is_set
        return tuple(
            joined.filter(x).select(df.columns) for x in (is_candidate, ~is_candidate)
        )


def _place(id_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash."""
    bit_index = pmod(id_hash, 2**_WORD_BITS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return pmod(shiftright(id_hash, _WORD_BITS), _WORDS), bit_mask
