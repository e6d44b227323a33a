"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every unigram and bigram in the training text is a context. Counts are sharded by the previous
word, so each shard holds complete contexts, along with the continuation counts of its words.

The model is small relative to the corpus it scores, so it is broadcast to avoid shuffling tokens.
A model too large for one task is broadcast a few shards at a time, over multiple passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, explode
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm import ngrams, trigrams
from curbflow.llm.arrays import (
    iter_group_indices,
    factorize,
    index_in_sorted,
    slice_batches,
    squeeze,
    unsqueeze,
)
from curbflow.llm.contexts import WordTokenizer
from curbflow.llm.corpus import Batches, select_id_and_text, map_batches, worker_cache
from curbflow.llm.trigrams import ARRAYS_TYPE, ShardingPlan, Trie
from curbflow.session import materialize, release_materialized

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# `exactly` holds counts of counts: how many bigrams, then trigrams, have counts of 1, 2, 3 and 4.
_COUNTS_SCHEMA = pa.schema(
    {"lane": pa.int32(), "trie": ARRAYS_TYPE, "exactly": pa.list_(pa.int64())}
)
_MODEL_SCHEMA = pa.schema(
    {"lane": pa.int32(), "trie": ARRAYS_TYPE, "continuations": pa.list_(pa.binary())}
)
_SCORES_SCHEMA = "doc_id long, n_tokens long, score double"

_SLICE_BYTES = 2 * 2**20

# A scoring task holds about 30 bytes in memory per training token in its pass.
_TASKS_PER_PASS = 4


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney smoothing parameters.

    `discounts` has one row per context length and one column each for counts of 0, 1, 2 and 3+.
    `bigrams` is the sum of all continuation counts. `unknown` is the probability of an unseen word.
    """

    discounts: np.ndarray
    bigrams: int
    unknown: float

    def word_chances(self, continuations: np.ndarray) -> np.ndarray:
        discounted_counts = (
            continuations - self.discounts[0, np.minimum(continuations, 3)]
        )
        return discounted_counts / self.bigrams + self.unknown

    def factors(
        self,
        context_length: int,
        counts: np.ndarray,
        context: np.ndarray,
        lower_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backoff weight of each context and the gain of each n-gram.

        An n-gram's probability is backoff * gain * its lower-order probability (`lower_probs`).
        """
        discount = self.discounts[context_length, np.minimum(counts, 3)]
        totals = np.bincount(context, counts)
        reserved = np.bincount(context, discount)
        reserved[totals == 0] = 1
        return reserved / np.maximum(totals, 1), 1 + (counts - discount) / (
            reserved[context] * lower_probs
        )


@dataclass(frozen=True)
class KneserNey:
    """A sharded Kneser-Ney trigram model. `table` has one row per non-empty shard."""

    layout: ShardingPlan
    table: DataFrame
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        tokenizer: WordTokenizer = WordTokenizer(),
        min_shards: int = 16,
        tokens_per_task: int = trigrams.TOKENS_PER_TASK,
    ) -> KneserNey:
        """Train on all rows. `min_shards` and `tokens_per_task` only affect partitioning."""
        plan = ShardingPlan.of(
            docs, min_shards, tokens_per_task, tokenizer, trunk_widths=(0, 0)
        )
        group_by_shard = partial(ngrams.task_per_lane, lanes=plan.shards)
        grouped = group_by_shard(trigrams.build_training_batches(docs, plan))
        counts = materialize(
            grouped.applyInArrow(_count_ngrams, from_arrow_schema(_COUNTS_SCHEMA))
        )
        words = map_batches(
            counts, _count_continuations, "lane int, word long, n long"
        ).groupBy("word")
        words = materialize(
            words.agg(F.sum("n").alias("n"), collect_list("lane").alias("lanes"))
        )
        smoothing = _estimate_smoothing(counts, words, plan.uniform)
        continuations = words.select(explode("lanes").alias("lane"), "word", "n")
        cogrouped = group_by_shard(counts).cogroup(group_by_shard(continuations))
        table = materialize(
            cogrouped.applyInArrow(
                _with_continuations, from_arrow_schema(_MODEL_SCHEMA)
            )
        )
        release_materialized(counts, words)
        return cls(plan, table, smoothing)

    def perplexities(self, docs: DataFrame, hide_repeats: bool = False) -> DataFrame:
        """Return `n_tokens` (including the end marker) and full-text `perplexity` per `doc_id`.

        With `hide_repeats`, a word that repeats the previous word is scored as unknown.
        Rows that share an id, including null, are scored as one document.
        """
        plan = replace(
            self.layout, reading=replace(self.layout.reading, hide_repeats=hide_repeats)
        )
        n_passes = max(-(-plan.tokens // (_TASKS_PER_PASS * plan.tokens_per_task)), 1)

        def score_pass(pass_idx: int) -> DataFrame:
            shards = (
                self.table.where(col("lane") % n_passes == pass_idx)
                .toArrow()
                .to_pylist()
            )
            shards = docs.sparkSession.sparkContext.broadcast(shards)
            score_fn = partial(
                _score_batches,
                plan,
                self.smoothing,
                shards,
                uuid.uuid4().hex,
                pass_idx == 0,
            )
            # Materialize so that only one pass's shards are broadcast at a time.
            scores = materialize(
                map_batches(
                    select_id_and_text(docs), score_fn, _SCORES_SCHEMA, keeps_cache=True
                )
            )
            shards.destroy()
            return scores

        scores = ngrams.sum_document_scores(
            reduce(lambda a, b: a.union(b), map(score_pass, range(n_passes)))
        )
        perplexity = F.pow(10, -col("score") / col("n_tokens")) / self.smoothing.unknown
        return scores.select("doc_id", "n_tokens", perplexity.alias("perplexity"))


class _ShardCounts:
    """A shard's `bigrams`, keyed like `Trie.twigs`, and its Kneser-Ney adjusted counts.

    A bigram's count is the number of distinct words that precede it. At the start of a text there
    is no preceding word, so the entry is not a trigram and adds its raw count to the bigram.
    """

    def __init__(self, trie: Trie):
        self.twig, word = trie.split(trie.entries)
        unigram_ctx, prev2 = trie.split(trie.twigs)
        is_trigram = prev2[self.twig] > 0
        self.bigrams, self.bigram = factorize(
            unigram_ctx[self.twig] * len(trie.words) + word
        )
        self.of_trigrams = trie.counts * is_trigram
        bigram_weights = np.where(is_trigram, 1, trie.counts)
        self.of_bigrams = np.bincount(self.bigram, bigram_weights).astype(np.int64)


class _ShardScorer:
    """Computes one shard's part of a text's log10 likelihood ratio against all-unknown words.

    A token's probability is its unigram probability times the backoff weights of its two contexts
    and the gains of its bigram and trigram, each 1 if unseen. The end marker also starts a text, so
    every token is the previous word exactly once. Its unigram probability is applied at that point,
    by the shard that holds it as a context.
    """

    def __init__(self, row: dict, smoothing: Smoothing):
        trie = Trie.unpacked(row["trie"])
        counts = _ShardCounts(trie)
        unigram_probs = smoothing.word_chances(unsqueeze(row["continuations"]))
        unigram_ctx, word = trie.split(counts.bigrams)
        backoff, gain = smoothing.factors(
            1, counts.of_bigrams, unigram_ctx, unigram_probs[word]
        )
        bigram_probs = (backoff[unigram_ctx] * gain * unigram_probs[word])[
            counts.bigram
        ]
        trigram_factors = smoothing.factors(
            2, counts.of_trigrams, counts.twig, bigram_probs
        )
        factors = (
            backoff * unigram_probs[trie.branches] / smoothing.unknown,
            gain,
            *trigram_factors,
        )
        self.trie = trie._replace(counts=None)
        self.bigrams = counts.bigrams
        # Append a zero so that unseen contexts and n-grams (index -1) contribute nothing.
        self.logs = [np.append(np.log10(factor), 0) for factor in factors]

    def scores(self, tokens: trigrams.ShardedTokens, indices: np.ndarray) -> np.ndarray:
        trie = self.trie
        local_ids = index_in_sorted(self.trie.words, tokens.codes)
        prev1, prev2, word = (
            local_ids[ids[indices]] for ids in (tokens.near, tokens.far, tokens.word)
        )
        unigram_ctx = index_in_sorted(trie.branches, prev1)
        bigram_ctx = trie.find(trie.twigs, unigram_ctx, prev2)
        bigram = trie.find(self.bigrams, unigram_ctx, word)
        trigram = trie.find(trie.entries, bigram_ctx, word)
        return sum(
            logs[idx]
            for logs, idx in zip(self.logs, (unigram_ctx, bigram, bigram_ctx, trigram))
        )


def _count_ngrams(key: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
    trie = Trie.total(ngrams.iter_rows(parcels))
    counts = _ShardCounts(trie)
    counts_by_order = counts.of_bigrams, counts.of_trigrams
    count_freqs = [
        np.count_nonzero(c == k) for c in counts_by_order for k in (1, 2, 3, 4)
    ]
    row = {"lane": key[0].as_py(), "trie": trie.packed(), "exactly": count_freqs}
    yield pa.RecordBatch.from_pylist([row], _COUNTS_SCHEMA)


def _count_continuations(batches: Batches) -> Batches:
    """Count the distinct words that precede each word within each shard."""
    for row in ngrams.iter_rows(batches):
        trie = Trie.unpacked(row["trie"])
        _, word = trie.split(_ShardCounts(trie).bigrams)
        continuations = np.bincount(word, minlength=len(trie.words))
        shard_ids = np.full(len(continuations), row["lane"], np.int32)
        yield pa.record_batch(
            {"lane": shard_ids, "word": trie.words, "n": continuations}
        )


def _with_continuations(counted: pa.Table, words: pa.Table) -> pa.Table:
    (row,) = counted.to_pylist()
    row["continuations"] = squeeze(words.sort_by("word")["n"].to_numpy())
    return pa.Table.from_pylist([row], _MODEL_SCHEMA)


def _estimate_smoothing(
    counted: DataFrame, words: DataFrame, uniform_prob: float
) -> Smoothing:
    ngram_freqs = counted.agg(*(F.sum(col("exactly")[i]) for i in range(8))).first()
    n = col("n")
    n_bigrams, n_types, *unigram_freqs = words.agg(
        F.sum(n), count_if(n > 0), *(count_if(n == k) for k in (1, 2, 3, 4))
    ).first()
    discounts = np.array(
        [
            (0, *_discounts(freqs))
            for freqs in (unigram_freqs, ngram_freqs[:4], ngram_freqs[4:])
        ]
    )
    n1, n2 = unigram_freqs[:2]
    reserved = float(discounts[0, 1:] @ [n1, n2, n_types - n1 - n2])
    return Smoothing(
        discounts,
        n_bigrams or 0,
        uniform_prob * reserved / n_bigrams if n_bigrams else uniform_prob,
    )


def _discounts(count_freqs: Sequence[int | None]) -> tuple[float, ...]:
    """Estimate discounts from the number of n-grams of one order with counts of 1, 2, 3 and 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = tuple(
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _score_batches(
    plan: ShardingPlan,
    smoothing: Smoothing,
    shards: Broadcast[list[dict]],
    name: str,
    counts_tokens: bool,
    batches: Batches,
) -> Batches:
    if name not in worker_cache:
        worker_cache.clear()
        worker_cache[name] = {
            row["lane"]: _ShardScorer(row, smoothing) for row in shards.value
        }
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        tokens = plan.place(batch["text"])
        log_scores = np.zeros(len(tokens.word))
        for shard, indices in iter_group_indices(tokens.shard):
            if scorer := worker_cache[name].get(shard):
                log_scores[indices] = scorer.scores(tokens, indices)
        doc_idx = np.repeat(np.arange(batch.num_rows), tokens.per_text)
        columns = [
            batch["doc_id"],
            tokens.per_text * counts_tokens,
            np.bincount(doc_idx, log_scores),
        ]
        yield pa.record_batch(columns, ngrams.arrow_schema(_SCORES_SCHEMA))
