"""Near-duplicate detection with SimHash (Charikar, 2002).

A text's fingerprint is the bitwise majority vote of its word shingle hashes, so similar texts have
fingerprints within a small Hamming distance. The search for those fingerprints is exact:

1. Identical fingerprints are deduplicated.
2. If two fingerprints differ in at most k bits, they match on at least one of k + 1 bit blocks.
   Each is assigned to one bucket per block, and oversized buckets are split recursively.
3. Spark sorts each bucket by Gray rank, and a `GrayIndex` finds the edges within it.
4. The edges from all buckets are merged into connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
)

from curbflow.llm.arrays import lengths_to_offsets, ranges, run_starts, slice_batches
from curbflow.llm.components import connected_components
from curbflow.llm.corpus import Batches, select_id_and_text, map_batches
from curbflow.llm.gray_index import spanning_links
from curbflow.llm.words import WordBuffer, hash_spans
from curbflow.operators.frames import union_all
from curbflow.operators.skew import skew_join
from curbflow.session import materialize

_FINGERPRINT_BITS = 64
_ALL_BITS_MASK = -1
_SLICE_BYTES = 2**20

# `free` masks the bits in which a bucket's members may differ; `fixed` holds the bits they share.
_BUCKET_KEYS = ["free", "fixed"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and the 64-bit `fingerprint` of its full text, with A-Z lowercased.

    Every occurrence of a shingle is counted. A text with fewer than `shingle_words` words is
    treated as one shingle, and null or blank text has fingerprint 0.
    """
    batch_fn = partial(_fingerprint_batches, shingle_words)
    return map_batches(
        select_id_and_text(docs), batch_fn, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected
    component. Fingerprints are connected if they differ in at most `max_distance` bits.

    Null and blank texts are duplicates of each other. Duplicate rows are preserved, and
    `component_id` is null only if every ID in the component is null. Text is never truncated, other
    columns are ignored, and empty input returns no rows. `max_bucket_size` only limits the cost of
    searching one bucket.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")

    def add_root(df: DataFrame) -> DataFrame:
        root = coalesce("root", "fingerprint")
        return skew_join(df, roots_df, ["fingerprint"], "left").withColumn("root", root)

    component_ids_df = materialize(
        add_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labeled_df = skew_join(
        materialize(add_root(fingerprints_df)), component_ids_df, ["root"]
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    IDs should be unique. If several rows share a retained ID (including null), only one is kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    is_first = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("is_first")
    id_stats_df = groups_df.groupBy("doc_id").agg(is_first, count("*").alias("rows"))
    # Join only against IDs with rows to drop, which avoids shuffling the text when there are few.
    duplicate_ids_df = materialize(
        id_stats_df.filter(~col("is_first") | (col("rows") > 1))
    )
    retained_df = skew_join(docs, duplicate_ids_df.select("doc_id"), ["doc_id"], "anti")
    repeated_ids_df = duplicate_ids_df.filter("is_first").select("doc_id")
    if not repeated_ids_df.count():
        return retained_df
    return retained_df.union(
        skew_join(docs, repeated_ids_df, ["doc_id"], "semi").dropDuplicates(["doc_id"])
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges (`src`, `dst`) between distinct `fingerprint`s that produce the same connected
    components as linking every pair within `max_distance`."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}.")
    entries_df = distinct_df.withColumn("free", lit(_ALL_BITS_MASK).cast("long"))
    masks = [-1]
    bucketed_dfs = []
    while masks:
        entries_df = _assign_buckets(entries_df, masks, max_distance + 1)
        # A bucket with at most `max_distance` free bits is a clique of bounded size; don't split it.
        is_oversized = (col("count") > max_bucket_size) & (
            bit_count("free") > max_distance
        )
        oversized_df = materialize(
            entries_df.groupBy(*_BUCKET_KEYS).count().filter(is_oversized).drop("count")
        )
        masks = [mask for (mask,) in oversized_df.select("free").distinct().collect()]
        bucketed_dfs.append(
            entries_df.join(oversized_df, _BUCKET_KEYS, "anti") if masks else entries_df
        )
        if masks:
            entries_df = materialize(
                entries_df.join(oversized_df, _BUCKET_KEYS, "semi").distinct()
            )
    sorted_df = (
        union_all(bucketed_dfs)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, gray_rank(col("fingerprint")))
    )
    return map_batches(
        sorted_df, partial(_link_batches, max_distance), "src long, dst long"
    )


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def _assign_buckets(
    entries_df: DataFrame, masks: list[int], num_blocks: int
) -> DataFrame:
    """Explode each entry into one row per block of its free bits, moving that block to `fixed`."""
    map_args = []
    for mask in masks:
        bits = [1 << bit for bit in range(_FINGERPRINT_BITS) if mask >> bit & 1]
        child_masks = [
            sum(bits) - sum(bits[block::num_blocks]) for block in range(num_blocks)
        ]
        signed_masks = np.array(child_masks, np.uint64).view(np.int64).tolist()
        map_args += [lit(mask).cast("long"), lit(signed_masks).cast("array<long>")]
    free_mask = explode(create_map(*map_args)[col("free")])
    fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("free"))
    return entries_df.select("fingerprint", free_mask.alias("free")).withColumn(
        "fixed", fixed_bits
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = WordBuffer.of(batch["text"], fold_case=True)
        has_words = words.per_text > 0
        word_counts = words.per_text[has_words]
        shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
        shingle_starts = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(word_counts, shingle_words), shingle_counts
        )
        hashes = hash_spans(
            words.buffer, words.offsets[shingle_starts], words.offsets[shingle_ends] - 1
        )
        fingerprints = np.zeros(batch.num_rows, np.uint64)
        fingerprints[has_words] = _majority_bits(hashes, shingle_counts)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
        )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes, return the bits that are set in more than half of them."""
    starts = lengths_to_offsets(lengths)[:-1]
    majority = np.zeros(len(lengths), np.uint64)
    for bit in np.arange(_FINGERPRINT_BITS, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        majority |= (2 * votes > lengths).astype(np.uint64) << bit
    return majority


def _link_batches(max_distance: int, batches: Batches) -> Batches:
    def find_edges(entries: np.ndarray) -> pa.RecordBatch:
        src, dst = spanning_links(entries[0], [entries[1], entries[2]], max_distance)
        return pa.record_batch({"src": src, "dst": dst})

    # A bucket may span batches, so carry each batch's last bucket over to the next.
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        batch_entries = np.stack(
            [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEYS)]
        )
        entries = np.hstack([carryover, batch_entries])
        last_bucket_start = run_starts(entries[1], entries[2]).max(initial=0)
        yield find_edges(entries[:, :last_bucket_start])
        carryover = entries[:, last_bucket_start:]
    yield find_edges(carryover)
