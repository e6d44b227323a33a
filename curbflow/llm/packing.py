"""Pack tokenized documents into training sequences with minimal padding.

A document is split only if it is longer than a sequence. Spark counts the pieces of each length,
`plan_sequences` turns that histogram into packing patterns, and the n-th piece of each length is
assigned to the n-th slot of that length. Packing is global across the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from curbflow.llm.arrays import positions_in_runs
from curbflow.llm.complements import PackingPattern, plan_sequences
from curbflow.llm.corpus import Batches
from curbflow.llm.tokens import EncodedBatch, build_ids_column, map_encoded
from curbflow.session import materialize, shuffle_partitions

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Split documents into pieces: `doc_id`, 0-based `piece`, `start` offset, `length` and `ids`.

    `eos_id` is appended to each document, so null or empty text yields one token. Only a document's
    first piece can be shorter than `capacity`. Duplicate rows and null ids are processed too. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return map_encoded(
        docs, tokenizer_file, eos_id, partial(_piece_batches, capacity), _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a `sequence_id` and an `offset` within it to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously. Existing columns with those two names are
    replaced; the rest are kept. Duplicates each get a slot, and ties break on `doc_id` and `piece`.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), compression="zstd")

    # Lengths are skewed (a third of all pieces may share one), so rank within salted buckets.
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark))).alias(
        "lot"
    )
    salted = pieces.select(struct("*").alias("row"), col("length").cast("long"), salt)
    bucket_counts = materialize(salted.groupBy("length", "lot").count())
    running = (
        Window.partitionBy("length")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_starts = bucket_counts.withColumn(
        "count", F.sum("count").over(running) - col("count")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = (
        salted.withColumn("rank", row_number().over(bucket_window) - 1)
        # Sort-merge join: the bucket table grows with the cluster, and pieces are already sorted.
        .join(bucket_starts.hint("merge"), ["length", "lot"]).withColumn(
            "rank", col("count") + col("rank")
        )
    )

    # Safe to broadcast: the table size depends only on the capacity (a few thousand rows for 2048).
    placements = broadcast(
        _build_placement_table(
            spark, plan_sequences(_length_counts(bucket_counts, capacity))
        )
    )
    slot_idx = col("rank") - col("first_rank")
    return (
        ranked.join(placements, "length")
        .filter((slot_idx >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", slot_idx, col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_idx % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces by `sequence_id`, returning `length`, `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _length_counts(bucket_counts: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        bucket_counts.groupBy("length").sum("count").take(capacity + 1)
    ):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"A piece has the length {length}; it must be from 1 to {capacity}."
            )
        counts[length] = count
    return counts


def _build_placement_table(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Build one row per pattern and length, with its rank range and first sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, count, offset)
            )
            offset += count * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, columns))))


def _piece_batches(capacity: int, encoded: Iterator[EncodedBatch]) -> Batches:
    for doc_ids, token_ids, offsets in encoded:
        counts = -(-np.diff(offsets) // capacity)
        doc = np.repeat(np.arange(len(counts)), counts)
        piece = positions_in_runs(counts)
        boundaries = np.concatenate(
            [[0], offsets[doc + 1] - (counts[doc] - 1 - piece) * capacity]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc),
                "piece": piece.astype(np.int32),
                "start": boundaries[:-1] - offsets[doc],
                "length": np.diff(boundaries),
                "ids": build_ids_column(token_ids, boundaries),
            }
        )
