"""Count all trigrams in a corpus, sharded by context.

Hot contexts, which are too frequent for a single task, form the *trunk* of the context tree. The
trunk always includes the empty context. All other contexts descend from it: a *branch* extends a
trunk context by one word, and a *twig* extends a branch by one more. Each branch is co-located with
all its twigs, so a shard can compute their totals locally and their number needs no limit. The size
of the trunk only affects how the work is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm import ngrams
from curbflow.llm.arrays import (
    distinct,
    iter_group_indices,
    factorize,
    lengths_to_offsets,
    positions_in_runs,
    index_in_sorted,
    fibonacci_hash,
    slice_batches,
    squeeze,
    squeeze_sorted,
    unsqueeze,
    unsqueeze_sorted,
)
from curbflow.llm.contexts import ContextTree, WordTokenizer
from curbflow.llm.corpus import Batches, select_id_and_text, map_batches
from curbflow.llm.relays import Load, ChunkReader, limit_fan_out
from curbflow.session import release_materialized

# A list of compressed arrays.
ARRAYS_TYPE = pa.list_(pa.list_(pa.binary()))
_SHARD_BATCH_SCHEMA = pa.schema(
    {"lane": pa.int32(), "trie": ARRAYS_TYPE, "docs": ARRAYS_TYPE}
)

TOKENS_PER_TASK = 2_000_000
_SLICE_BYTES = 4 * 2**20
_SHARDS_PER_TRUNK_SHARD = 4

# Hot contexts beyond these limits become branches, which increases the size of their shards.
_TRUNK_WIDTHS = (2**20, 2**10)

# Shard batches are scored sequentially, so a lane (a sub-partition of a shard) can process more
# tokens than a shard can hold.
_TASKS_PER_LANE = 4
_LOAD_SAMPLE_FRACTION = 1 / 16

# Up to `_RANKED_WORDS` frequent words are encoded as their 1-based rank, and the rest as their hash
# with the `_RARE` bit set. This only serves to reduce the size of shard batches.
_RANKED_WORDS, _RARE = 2**21, 2**62


class ShardedTokens(NamedTuple):
    """Each token's `trunk` context, the `near` and `far` words that identify its branch and twig,
    its `word` and its `shard`. Words are indices into `codes`, where 0 means no word.
    """

    codes: np.ndarray
    trunk: np.ndarray
    near: np.ndarray
    far: np.ndarray
    word: np.ndarray
    shard: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class ShardingPlan(ngrams.Layout):
    """A layout whose `contexts` form the trunk. `ranks` maps frequent word hashes to ranks."""

    ranks: Broadcast[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_shards: int,
        tokens_per_task: int,
        tokenizer: WordTokenizer = WordTokenizer(),
        trunk_widths: tuple[int, int] = _TRUNK_WIDTHS,
    ) -> ShardingPlan:
        """Build a sharding plan from the corpus's word frequencies.

        With `trunk_widths` of 0, every preceding word is a branch of the empty context.
        """
        word_counts = ngrams.count_words(docs, tokenizer)
        n_tokens, n_words, top_words, counts = ngrams.common_words(
            word_counts, _find_min_ranked_count(word_counts)
        )
        release_materialized(word_counts)
        n_hot_words = int((2 * counts > tokens_per_task).sum())
        widths = tuple(min(width, n_hot_words) for width in trunk_widths)
        trunk = ContextTree(top_words[: widths[0]], widths)
        n_shards = max(min_shards, -(-n_tokens // tokens_per_task))
        hash_order = np.argsort(top_words)
        ranks = top_words[hash_order], np.append(hash_order + 1, 0).astype(np.int32)
        ranks = docs.sparkSession.sparkContext.broadcast(ranks)
        return cls(
            tokenizer, trunk, n_shards, n_tokens, n_words, tokens_per_task, ranks
        )

    @property
    def trunk_shards(self) -> int:
        return -(-self.shards // _SHARDS_PER_TRUNK_SHARD)

    def trunk_shard_of(self, codes: np.ndarray) -> np.ndarray:
        """Assign trunk shards by predicted word, so that even the hottest context is split."""
        return fibonacci_hash(codes) % self.trunk_shards

    def place(self, texts: pa.Array) -> ShardedTokens:
        tokens, (common_hashes, ranks) = self.reading.tokens(texts), self.ranks.value
        rank_idx = index_in_sorted(common_hashes, tokens.vocabulary)
        codes = np.where(rank_idx < 0, tokens.vocabulary | _RARE, ranks[rank_idx])
        codes, inverse = np.unique(np.append(0, codes), return_inverse=True)
        word = inverse[1:].astype(np.int32)[tokens.index]
        lag2_word = np.roll(word, 2) * (positions_in_runs(tokens.per_text) > 0)
        trunk = self.contexts.of(tokens)
        depth = self.contexts.depth[trunk]
        near = np.where(depth == 0, np.roll(word, 1), lag2_word * (depth == 1))
        far = lag2_word * (depth == 0)
        # A token whose full context is in the trunk can go to any shard, so hash it by its word.
        shard = (
            fibonacci_hash(
                fibonacci_hash(codes)[np.where(near > 0, near, word)] + trunk
            )
            % self.shards
        )
        return ShardedTokens(codes, trunk, near, far, word, shard, tokens.per_text)


class Trie(NamedTuple):
    """Sorted word codes and three levels of sorted keys, with a count for each leaf entry.

    Each key is `parent_idx * len(words) + word_idx`, where `parent_idx` indexes the previous level
    (or the trunk contexts, for `branches`).
    """

    words: np.ndarray
    branches: np.ndarray
    twigs: np.ndarray
    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls) -> Trie:
        return cls(np.zeros(1, np.int64), *np.zeros((4, 0), np.int64))

    @classmethod
    def unpacked(cls, arrays: Sequence[Sequence[bytes]]) -> Trie:
        return cls(*map(unsqueeze_sorted, arrays[:-1]), unsqueeze(arrays[-1]))

    @classmethod
    def total(cls, shard_batches: Iterable[dict]) -> Trie:
        """Merge one shard's batches. Memory scales with distinct trigrams, not batch count."""
        tries, n_pending = [cls.empty()], 0
        for row in shard_batches:
            tries.append(cls.unpacked(row["trie"]))
            n_pending += len(tries[-1].entries)
            if n_pending > max(len(tries[0].entries), TOKENS_PER_TASK):
                tries, n_pending = [_merge_tries(tries)], 0
        return _merge_tries(tries)

    def packed(self) -> list[list[bytes]]:
        return [*map(squeeze_sorted, self[:-1]), squeeze(self.counts)]

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys into parent indices and word indices."""
        parent_idx = keys // len(self.words)
        return parent_idx, keys - parent_idx * len(self.words)

    def find(
        self, keys: np.ndarray, parent_idx: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return the index in `keys` of each (parent, word) pair, or -1 if it is missing."""
        return index_in_sorted(
            keys, np.where(word_idx < 0, -1, parent_idx * len(self.words) + word_idx)
        )


def build_training_batches(docs: DataFrame, plan: ShardingPlan) -> DataFrame:
    """Count trigrams in text chunks of a few megabytes, producing one row per chunk and shard."""
    return _build_shard_batches(
        docs, plan, np.ones(plan.shards, np.int64), by_document=False
    )


def build_scoring_batches(
    docs: DataFrame, plan: ShardingPlan
) -> tuple[DataFrame, np.ndarray]:
    """Return shard batches of per-document trigram counts, and the number of lanes per shard.

    Lane counts are estimated from a sample. The batches still cover every token, so sampling does
    not affect scores.
    """

    def estimate_shard_loads(batches: Batches) -> Batches:
        load = np.zeros(plan.shards)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            load += np.bincount(plan.place(batch["text"]).shard, minlength=plan.shards)
        load /= _LOAD_SAMPLE_FRACTION
        yield pa.record_batch({"shard": np.flatnonzero(load), "load": load[load > 0]})

    shard_loads = map_batches(
        select_id_and_text(docs).sample(_LOAD_SAMPLE_FRACTION, 1),
        estimate_shard_loads,
        ngrams.LOADS_SCHEMA,
    )
    lanes = ngrams.compute_lane_counts(
        shard_loads, plan.shards, _TASKS_PER_LANE * plan.tokens_per_task
    )
    return _build_shard_batches(docs, plan, lanes, by_document=True), lanes


def _find_min_ranked_count(word_counts: DataFrame) -> int:
    """Return the lowest count threshold (at least 2) that keeps at most `_RANKED_WORDS` words.

    The histogram is safe to collect: distinct counts sum to at most the number of tokens, so it has
    at most sqrt(2 * n_tokens) rows.
    """
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > _RANKED_WORDS
    return int(histogram["n"].to_numpy()[exceeds_limit].max(initial=1)) + 1


def _build_shard_batches(
    docs: DataFrame, plan: ShardingPlan, lanes: np.ndarray, by_document: bool
) -> DataFrame:
    read_chunks = partial(_iter_token_chunks, plan, lanes, by_document)
    df, read_chunks = limit_fan_out(
        select_id_and_text(docs),
        read_chunks,
        int(lanes.sum()),
        plan.tokens_per_task // 3,
    )
    return map_batches(
        df,
        partial(_pack_shard_batches, read_chunks),
        from_arrow_schema(_SHARD_BATCH_SCHEMA),
    )


def _iter_token_chunks(
    plan: ShardingPlan, lanes: np.ndarray, by_document: bool, batches: Batches
) -> Iterator[Load]:
    lane_offsets = lengths_to_offsets(lanes)
    is_split = lanes > 1
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        sharded = plan.place(batch["text"])
        ids = batch["doc_id"].fill_null(ngrams.NULL_ID).to_numpy() * by_document
        doc_ids, inverse = np.unique(ids, return_inverse=True)
        doc_idx = np.repeat(inverse, sharded.per_text)
        lane = lane_offsets[sharded.shard]
        salted_idx = np.flatnonzero(is_split[sharded.shard])
        lane[salted_idx] += (
            fibonacci_hash(doc_ids)[doc_idx[salted_idx]]
            % lanes[sharded.shard[salted_idx]]
        )
        # Use a row-major layout so that gathering a lane's tokens reads each from memory once.
        tokens = np.stack(
            [sharded.near, sharded.far, sharded.word, sharded.trunk, doc_idx],
            1,
            dtype="i4",
        )
        yield Load(sharded.codes, doc_ids, tokens, lane)


def _pack_shard_batches(loads: ChunkReader, batches: Batches) -> Batches:
    for codes, doc_ids, tokens, lane in loads(batches):
        local_idx = np.zeros(len(codes), np.int32)
        doc_bits = len(doc_ids).bit_length()
        rows = []
        for lane_id, token_idx in iter_group_indices(lane):
            lane_tokens = np.ascontiguousarray(tokens.take(token_idx, axis=0).T)
            lane_vocab = distinct(np.append(lane_tokens[:3], np.int32(0)))
            local_idx[lane_vocab], vocab_size = np.arange(len(lane_vocab)), np.int64(
                len(lane_vocab)
            )
            near, far, word = local_idx.take(lane_tokens[:3])
            branches, branch_idx = factorize(lane_tokens[3] * vocab_size + near)
            twigs, twig_idx = factorize(branch_idx * vocab_size + far)
            keys = (twig_idx * vocab_size + word) << doc_bits | lane_tokens[4]
            keys, counts = np.unique(keys, return_counts=True)
            entries = keys >> doc_bits
            doc_idx = keys & (1 << doc_bits) - 1
            has_doc = np.bincount(doc_idx) > 0
            docs = [
                squeeze((np.cumsum(has_doc) - 1)[doc_idx]),
                squeeze_sorted(doc_ids[np.flatnonzero(has_doc)]),
            ]
            trie = Trie(codes[lane_vocab], branches, twigs, entries, counts)
            rows.append({"lane": lane_id, "trie": trie.packed(), "docs": docs})
        yield pa.RecordBatch.from_pylist(rows, _SHARD_BATCH_SCHEMA)


def _merge_tries(tries: list[Trie]) -> Trie:
    words = distinct(np.concatenate([trie.words for trie in tries]))
    word_maps = [np.searchsorted(words, trie.words) for trie in tries]
    levels, parent_maps = [], [None] * len(tries)
    for level in ("branches", "twigs", "entries"):
        keys = []
        for trie, word_map, parent_map in zip(tries, word_maps, parent_maps):
            parent_idx, word_idx = trie.split(getattr(trie, level))
            parent_idx = parent_idx if parent_map is None else parent_map[parent_idx]
            keys.append(parent_idx * len(words) + word_map[word_idx])
        merged_keys, inverse = factorize(np.concatenate(keys))
        levels.append(merged_keys)
        parent_maps = np.split(
            inverse, lengths_to_offsets([len(trie_keys) for trie_keys in keys])[1:-1]
        )
    counts = np.bincount(inverse, np.concatenate([trie.counts for trie in tries]))
    return Trie(words, *levels, counts.astype(np.int64))
