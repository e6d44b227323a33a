"""Shared n-gram model utilities: word counts, skew handling and counts sharded by predicted word.

A shard holds a word's n-grams of every order, so it can interpolate them locally. Only per-context
totals are shared between shards, and `ContextTree` bounds their number.

A shard with too much load for one task, such as that of a very frequent word, is split across
several partitions, called lanes. Lane assignment depends only on the data, so the output of a
retried task is consistent with what other tasks have already read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, nullif, sequence

from curbflow.llm.arrays import (
    distinct,
    lengths_to_offsets,
    index_in_sorted,
    run_starts,
    slice_batches,
    squeeze,
    unsqueeze,
    unsqueeze_sorted,
)
from curbflow.llm.contexts import ContextTree, WordTokenizer
from curbflow.llm.corpus import Batches, select_id_and_text, map_batches
from curbflow.llm.expressions import long_array
from curbflow.session import materialize

_WORD_COUNTS_SCHEMA = "word long, n long"
LOADS_SCHEMA = "shard long, load double"
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_SLICE_BYTES = 4 * 2**20
_VECTOR_BATCH_SIZE = 64
_MAX_BUFFERED_WORDS = 2**20
NULL_ID = -(2**63)

# Minimum fraction of all tokens for a word to be common. This bounds the number of common words.
_COMMON_WORD_FRACTION = 2**-20


class Shard:
    """N-gram counts, with one entry per observed (word, context) pair and per ancestor context.

    Each key is the word's index in `words` times the number of contexts, plus the context id.
    """

    def __init__(self, row: dict, contexts: ContextTree):
        self.contexts = contexts
        self.words = unsqueeze_sorted(row["words"])
        self.keys = unsqueeze_sorted(row["keys"])
        self.direct = unsqueeze(row["counts"])
        self.context = self.keys % contexts.size
        self.parent = np.searchsorted(self.keys, _parent_keys(self.keys, contexts))
        depth = contexts.depth[self.context]
        self.levels = [
            np.flatnonzero(depth == level) for level in range(contexts.order)
        ]

    def counts(
        self, propagated: np.ndarray, direct: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each entry's own count (or `direct`) plus counts propagated from its children."""
        child_counts = np.bincount(
            self.parent, propagated * (self.context > 0), len(self.keys)
        )
        return (self.direct if direct is None else direct) + child_counts.astype(
            np.int64
        )

    def word_counts(self) -> np.ndarray:
        """Return the token count per word, with a trailing 0 for unknown words (index -1)."""
        return np.bincount(
            self.keys // self.contexts.size, self.direct, len(self.words) + 1
        )

    def totals(self, *values: np.ndarray) -> list[bytes]:
        """Sum each array in `values` by context and serialize the result for `sum_shard_totals`."""
        sums = [
            np.bincount(self.context, value, self.contexts.size) for value in values
        ]
        return squeeze(np.concatenate(sums))


@dataclass(frozen=True)
class Layout:
    """Configuration shared by all tasks, and the size of the training corpus."""

    reading: WordTokenizer
    contexts: ContextTree
    shards: int
    tokens: int
    distinct_words: int
    tokens_per_task: int

    @property
    def uniform(self) -> float:
        """The uniform word probability, treating all unknown words as one vocabulary entry."""
        return 1 / (self.distinct_words + 1)

    def base_scores(self, counts: np.ndarray) -> np.ndarray:
        """Return log10 unigram probabilities for the given word counts, with add-0.5 smoothing."""
        return np.log10(
            (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_words + 1))
        )


def sum_shard_totals(vectors: DataFrame, layout: Layout, n_rows: int) -> np.ndarray:
    """Sum `totals` across shards into `n_rows` rows, using tree aggregation for many shards."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        zeros = np.zeros(n_rows * layout.contexts.size, np.int64)
        return sum((unsqueeze(row["totals"]) for row in iter_rows(batches)), zeros)

    def sum_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield pa.record_batch(
            {"shard": pa.array(key), "totals": [squeeze(sum_batches(batches))]}
        )

    vectors = vectors.select("shard", "totals")
    n_groups = layout.shards
    while n_groups > _VECTOR_BATCH_SIZE:
        n_groups = -(-n_groups // _VECTOR_BATCH_SIZE)
        grouped = vectors.withColumn("shard", col("shard") % n_groups).groupBy("shard")
        vectors = grouped.applyInArrow(sum_group, "shard int, totals array<binary>")
    return sum_batches(vectors.toArrow().to_batches()).reshape(n_rows, -1)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, since a single row can be several megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def count_words(docs: DataFrame, reading: WordTokenizer) -> DataFrame:
    """Return a materialized DataFrame of each hashed `word` and its count `n`."""
    partials = map_batches(
        select_id_and_text(docs),
        partial(_preaggregate_word_counts, reading),
        _WORD_COUNTS_SCHEMA,
    )
    return materialize(partials.groupBy("word").agg(F.sum("n").alias("n")))


def common_words(words: DataFrame, min_count: int | None = None) -> tuple:
    """Return the token count, vocabulary size, common words and their counts (descending).

    `min_count` overrides the default threshold for a common word, a fixed fraction of all tokens.
    """
    n_tokens, n_words = words.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    common = words.filter(
        col("n") >= (min_count or n_tokens * _COMMON_WORD_FRACTION)
    ).toArrow()
    ranked = common.sort_by([("n", "descending"), ("word", "ascending")])
    return n_tokens, n_words, ranked["word"].to_numpy(), ranked["n"].to_numpy()


def task_per_lane(rows: DataFrame, lanes: int) -> GroupedData:
    """Group by lane, one per partition. Lanes are balanced, so hash collisions would cause skew."""
    return rows.repartitionById(int(lanes), "lane").groupBy("lane")


def replicate_per_lane(table: DataFrame, lanes: np.ndarray) -> DataFrame:
    """Replicate each row to every `lane` of its `shard`."""
    offsets = long_array(lengths_to_offsets(lanes)).cast("array<int>")
    shard = col("shard")
    return table.withColumn(
        "lane", explode(sequence(offsets[shard], offsets[shard + 1] - 1))
    )


def compute_lane_counts(
    loads: DataFrame, n_shards: int, load_per_lane: int
) -> np.ndarray:
    """Return the number of lanes each `shard` needs for its total `load`."""
    lanes = np.ones(n_shards, np.int64)
    for shard, load in loads.groupBy("shard").sum("load").collect():
        lanes[shard] = -(-load // load_per_lane)
    return lanes


def sum_document_scores(partials: DataFrame) -> DataFrame:
    """Sum each document's partial scores across shards."""
    doc_id = nullif(col("doc_id"), lit(NULL_ID)).alias("doc_id")
    return partials.groupBy(doc_id).agg(
        *(F.sum(name).alias(name) for name in partials.columns[1:])
    )


def with_ancestor_keys(keys: np.ndarray, contexts: ContextTree) -> np.ndarray:
    """Return the distinct keys, plus keys for the same words in all ancestor contexts."""
    keys = distinct(keys)
    for _ in contexts.widths:
        keys = distinct(np.append(keys, _parent_keys(keys, contexts)))
    return keys


def interpolate_probabilities(
    shard: Shard, probs: np.ndarray, backoff: np.ndarray, uniform: float
) -> np.ndarray:
    """Interpolate `probs` with lower-order probabilities, in place.

    `probs` (per entry) and `backoff` (per context) have one row per sample, such that
    P(word | context) = probs + backoff * P(word | parent context).
    """
    for idx in shard.levels:
        lower_order = (
            probs[:, shard.parent[idx]] if idx is not shard.levels[0] else uniform
        )
        probs[:, idx] += backoff[:, shard.context[idx]] * lower_order
    return probs


def backoff_probabilities(
    shard: Shard,
    probs: np.ndarray,
    backoff: np.ndarray,
    uniform: float,
    word: np.ndarray,
    context: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Return `weight` times the probability of n-grams not in the shard, averaged over samples.

    Each n-gram accumulates backoff weights until it reaches a context where the word was observed.
    """
    contexts = shard.contexts
    pending = np.arange(len(word))
    means = np.empty(len(word))
    while len(pending):
        weight = weight * backoff[:, context]
        is_root = context == 0
        context = contexts.parent[context]
        entry = index_in_sorted(shard.keys, word[pending] * contexts.size + context)
        found = entry >= 0
        means[pending[found]] = (weight[:, found] * probs[:, entry[found]]).mean(axis=0)
        means[pending[is_root]] = weight[:, is_root].mean(axis=0) * uniform
        unresolved = ~(found | is_root)
        pending = pending[unresolved]
        context = context[unresolved]
        weight = weight[:, unresolved]
    return means


def _count_word_batches(reading: WordTokenizer, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        tokens = reading.tokens(batch["text"])
        counts = np.bincount(tokens.index, minlength=len(tokens.vocabulary))
        yield pa.record_batch(
            {"word": tokens.vocabulary[counts > 0], "n": counts[counts > 0]}
        )


def _preaggregate_word_counts(reading: WordTokenizer, batches: Batches) -> Batches:
    """Combine word counts map-side, flushing the buffer at about a million distinct words."""
    words = counts = empty = np.zeros(0, np.int64)
    for batch in _count_word_batches(reading, batches):
        batch_words = batch["word"].to_numpy()
        batch_counts = batch["n"].to_numpy()
        words, counts = _sum_by_key([words, batch_words], [counts, batch_counts])
        if len(words) > _MAX_BUFFERED_WORDS:
            yield pa.record_batch({"word": words, "n": counts})
            words = counts = empty
    yield pa.record_batch({"word": words, "n": counts})


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    return keys[order[group_starts]], np.add.reduceat(
        np.concatenate(counts)[order], group_starts
    )


def _parent_keys(keys: np.ndarray, contexts: ContextTree) -> np.ndarray:
    context = keys % contexts.size
    return keys - context + contexts.parent[context]


def arrow_schema(schema: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    fields = (field.split() for field in schema.split(", "))
    return pa.schema(
        (name, types.get(dtype, pa.list_(pa.binary()))) for name, dtype in fields
    )
