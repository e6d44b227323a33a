"""A hierarchical Pitman-Yor trigram model (Teh, 2006), trained by distributed Gibbs sampling.

In the Chinese restaurant process representation, each context is a restaurant, the tokens that
follow it are customers, and words are dishes. Every table adds one customer to the parent
restaurant, which is shared by all contexts that differ only in their oldest word. The root has a
uniform base distribution. Every unigram and bigram in the corpus has its own restaurant, so the
model grows with the corpus.

The sampler alternates between the branches and the trunk, as described in `trigrams`. The branches
run Gibbs sweeps with the trunk's probabilities held fixed, then send it requests containing their
table counts per dish. The trunk is resampled with its totals held fixed, as in distributed samplers
for topic models (Newman et al., 2009), and replies with the probabilities of the requested dishes.
Seeds are derived from the shard id, so task retries are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm import ngrams, trigrams
from curbflow.llm.arrays import (
    distinct,
    iter_group_indices,
    lengths_to_offsets,
    index_in_sorted,
    squeeze,
    squeeze_sorted,
    unsqueeze,
    unsqueeze_sorted,
)
from curbflow.llm.corpus import Batches, map_batches, prompt_shuffle_cleanup
from curbflow.llm.expressions import long_array
from curbflow.llm.ngrams import Shard, iter_rows
from curbflow.llm.restaurants import (
    ShardRestaurants,
    Predictor,
    PitmanYorPrior,
    Seating,
    TrunkRestaurants,
)
from curbflow.llm.trigrams import ARRAYS_TYPE, ShardingPlan, Trie
from curbflow.session import materialize, release_materialized

_ARRAY_TYPE = pa.list_(pa.binary())
_REQUEST_TYPE = pa.struct(
    {"lane": pa.int32(), "sender": pa.int32(), "dishes": ARRAYS_TYPE}
)
_BRANCHES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "trie": ARRAYS_TYPE,
        "seatings": ARRAYS_TYPE,
        "orders": pa.list_(_REQUEST_TYPE),
    }
)
_TRUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **dict.fromkeys(["words", "keys", "counts", "totals"], _ARRAY_TYPE),
        "seatings": ARRAYS_TYPE,
        "senders": pa.list_(pa.int32()),
        "ordered": ARRAYS_TYPE,
    }
)
_REPLY_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sender": pa.int32(), "values": pa.binary()}
)
_SCORES_SCHEMA = ngrams.arrow_schema(ngrams.SCORES_SCHEMA)
_UNRESOLVED_FIELDS = {"shard": pa.int32(), "code": pa.int64(), "context": pa.int64()}
_PARTIAL_SCORES_SCHEMA = pa.unify_schemas(
    [_SCORES_SCHEMA, pa.schema(_UNRESOLVED_FIELDS | {"left": pa.list_(pa.float64())})]
)

_TRUNK_SWEEPS = 2


@dataclass(frozen=True)
class PitmanYor:
    """Sampled branch and trunk seatings, with the trunk's customer and table totals per sample."""

    layout: ShardingPlan
    prior: PitmanYorPrior
    branches: DataFrame
    trunk: DataFrame
    totals: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        prior: PitmanYorPrior = PitmanYorPrior(),
        burn_in: int = 3,
        samples: int = 3,
        seed: int = 1,
        min_shards: int = 32,
        tokens_per_task: int = trigrams.TOKENS_PER_TASK,
    ) -> PitmanYor:
        """Train on all tokens in `docs`, lowercasing A-Z and treating null text as empty.

        Runs `burn_in` Gibbs sweeps, then retains the seatings of the next `samples` sweeps. If
        `samples` is 0, the last seating is retained. A model trained on empty input assigns
        probability 1 to every text.
        """
        if {len(prior.discounts), len(prior.strengths)} != {3} or min(
            burn_in, samples
        ) < 0:
            raise ValueError(
                "The prior needs three context lengths, and no count is negative."
            )
        with prompt_shuffle_cleanup(docs.sparkSession):
            plan = ShardingPlan.of(docs, min_shards, tokens_per_task)
            training_batches = ngrams.task_per_lane(
                trigrams.build_training_batches(docs, plan), plan.shards
            )

            def init_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
                shard = ShardRestaurants(
                    Trie.total(iter_rows(batches)), plan.contexts, prior
                )
                row = _build_branches_row(
                    plan, key[0].as_py(), shard, [shard.first_seating()]
                )
                yield pa.RecordBatch.from_pylist([row], _BRANCHES_SCHEMA)

            branches = training_batches.applyInArrow(
                init_shard, from_arrow_schema(_BRANCHES_SCHEMA)
            )
            model = cls._with_trunk(
                plan, prior, materialize(branches), 1, None, (seed, 0)
            )
            for phase, (n_sweeps, n_retained) in enumerate(
                [(burn_in, 1), (samples, samples)], 1
            ):
                if n_sweeps:
                    model = model._swept(n_sweeps, n_retained, (seed, phase))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per `doc_id`.

        `n_known` counts in-vocabulary tokens. `score` is the text's log10 probability, with each
        token's probability averaged over the samples. `base_score` is its log10 probability under a
        unigram model with add-0.5 smoothing. All unknown words share one extra vocabulary entry.

        Null text is treated as empty, and rows with the same id, including null, are scored as one
        document. Texts are never truncated, other columns are ignored, and empty input returns no
        rows.
        """
        plan = self.layout
        prior = self.prior
        totals = self.totals

        def score_branch_group(scoring_batches: pa.Table, model: pa.Table) -> pa.Table:
            partial_scores = _score_branches(
                plan, prior, len(totals), scoring_batches, model
            )
            return pa.Table.from_batches(partial_scores, _PARTIAL_SCORES_SCHEMA)

        def score_trunk_group(unresolved: pa.Table, model: pa.Table) -> pa.Table:
            return _score_trunk(plan, prior, totals, unresolved, model)

        with prompt_shuffle_cleanup(docs.sparkSession):
            scoring_batches, lanes = trigrams.build_scoring_batches(docs, plan)
            model = self.branches.drop("orders").unionByName(self._replies(), True)
            cogrouped = ngrams.task_per_lane(scoring_batches, lanes.sum()).cogroup(
                _group_by_lane(model, lanes)
            )
            partial_scores = materialize(
                cogrouped.applyInArrow(
                    score_branch_group, from_arrow_schema(_PARTIAL_SCORES_SCHEMA)
                ),
                "zstd",
            )

        unresolved = partial_scores.where(col("shard").isNotNull())
        loads = unresolved.withColumn("load", lit(1))
        lanes = ngrams.compute_lane_counts(
            loads, plan.trunk_shards, plan.tokens_per_task
        )
        first_lane, n_lanes = (
            long_array(x)[col("shard")] for x in (lengths_to_offsets(lanes), lanes)
        )
        lane = (first_lane + pmod(xxhash64("doc_id", "code"), n_lanes)).cast("int")
        cogrouped = ngrams.task_per_lane(
            unresolved.withColumn("lane", lane), lanes.sum()
        ).cogroup(
            _group_by_lane(self.trunk.drop("totals", "senders", "ordered"), lanes)
        )
        resolved = partial_scores.where(col("shard").isNull()).select(
            _SCORES_SCHEMA.names
        )
        scores = ngrams.sum_document_scores(
            resolved.union(
                cogrouped.applyInArrow(score_trunk_group, ngrams.SCORES_SCHEMA)
            )
        )
        return scores.withColumn(
            "perplexity", 10 ** (-scores["score"] / scores["n_tokens"])
        )

    @classmethod
    def _with_trunk(
        cls,
        plan: ShardingPlan,
        prior: PitmanYorPrior,
        branches: DataFrame,
        samples: int,
        prev_totals: np.ndarray | None,
        seed: tuple[int, ...],
    ) -> PitmanYor:
        def sample_trunk_shard(requests: pa.Table) -> pa.Table:
            row = _build_trunk_row(plan, prior, prev_totals, seed, requests)
            return pa.Table.from_pylist([row], _TRUNK_SCHEMA)

        requests = ngrams.task_per_lane(
            branches.select(inline("orders")), plan.trunk_shards
        )
        trunk = materialize(
            requests.applyInArrow(sample_trunk_shard, from_arrow_schema(_TRUNK_SCHEMA))
        )
        totals = ngrams.sum_shard_totals(trunk, plan, 2 * samples).reshape(
            samples, 2, -1
        )
        return cls(plan, prior, branches, trunk, totals)

    def _swept(
        self, n_sweeps: int, n_retained: int, seed: tuple[int, ...]
    ) -> PitmanYor:
        """Return the model after `n_sweeps` more sweeps, releasing this model's DataFrames."""
        plan = self.layout
        prior = self.prior
        samples = len(self.totals)

        def sweep_shard(model: pa.Table) -> pa.Table:
            row, shard, reply_values = _load_shard(plan, prior, samples, model)
            rng = np.random.default_rng([*seed, 0, row["shard"]])
            seatings = [shard.seating(row["seatings"][-1])]
            for _ in range(n_sweeps):
                seatings = [
                    *seatings,
                    shard.sweep(seatings[-1], reply_values[-2], rng),
                ][-n_retained:]
            row = _build_branches_row(plan, row["shard"], shard, seatings, row["trie"])
            return pa.Table.from_pylist([row], _BRANCHES_SCHEMA)

        model = self.branches.drop("orders").unionByName(self._replies(), True)
        shards = ngrams.task_per_lane(
            model.withColumn("lane", col("shard")), plan.shards
        )
        branches = materialize(
            shards.applyInArrow(sweep_shard, from_arrow_schema(_BRANCHES_SCHEMA))
        )
        release_materialized(self.branches, self.trunk)
        return self._with_trunk(
            plan, prior, branches, n_retained, self.totals[-1], seed
        )

    def _replies(self) -> DataFrame:
        build_replies = partial(_reply_batches, self.layout, self.prior, self.totals)
        return map_batches(
            self.trunk.drop("totals"), build_replies, from_arrow_schema(_REPLY_SCHEMA)
        )


def _group_by_lane(table: DataFrame, lanes: np.ndarray) -> GroupedData:
    return ngrams.task_per_lane(ngrams.replicate_per_lane(table, lanes), lanes.sum())


def _build_branches_row(
    plan: ShardingPlan,
    shard_id: int,
    shard: ShardRestaurants,
    seatings: list[Seating],
    packed_trie: list | None = None,
) -> dict:
    """Serialize a branch shard and its requests to the trunk.

    A request holds the word, context, token count and per-sample table counts of each dish.
    """
    word_idx, context = np.divmod(shard.dishes, plan.contexts.size)
    codes = shard.trie.words[word_idx]
    table_counts = [
        shard.branches.passed_up(branch_seating) for branch_seating, _ in seatings
    ]
    columns = [context, shard.tokens_per_dish(), *table_counts]
    requests = [
        {
            "lane": lane,
            "sender": shard_id,
            "dishes": [
                squeeze_sorted(codes[idx]),
                *(squeeze(column[idx]) for column in columns),
            ],
        }
        for lane, idx in iter_group_indices(plan.trunk_shard_of(codes))
    ]
    return {
        "shard": shard_id,
        "trie": packed_trie or shard.trie.packed(),
        "seatings": [squeeze(np.concatenate(seating)) for seating in seatings],
        "orders": requests,
    }


def _build_trunk_row(
    plan: ShardingPlan,
    prior: PitmanYorPrior,
    prev_totals: np.ndarray | None,
    seed: tuple,
    requests: pa.Table,
) -> dict:
    rows = requests.sort_by("sender").to_pylist()
    codes = [unsqueeze_sorted(row["dishes"][0]) for row in rows]
    words = distinct(np.concatenate(codes))
    requested = [
        np.searchsorted(words, sender_codes) * plan.contexts.size
        + unsqueeze(row["dishes"][1])
        for sender_codes, row in zip(codes, rows)
    ]
    keys = ngrams.with_ancestor_keys(np.concatenate(requested), plan.contexts)
    requested = [np.searchsorted(keys, sender_keys) for sender_keys in requested]
    dish_idx = np.concatenate(requested)
    token_counts, *customers_per_sample = (
        np.bincount(
            dish_idx, np.concatenate([*map(unsqueeze, column)]), len(keys)
        ).astype(np.int64)
        for column in zip(*(row["dishes"][2:] for row in rows))
    )
    shard_row = {"words": squeeze_sorted(words), "keys": squeeze_sorted(keys)}
    shard_row["counts"] = squeeze(token_counts)
    trunk = TrunkRestaurants(Shard(shard_row, plan.contexts), prior, plan.uniform)
    shard_id = rows[0]["lane"]
    rng = np.random.default_rng([*seed, 1, shard_id])
    seatings = []
    for customers in customers_per_sample:
        table_counts = trunk.first_seating(customers)
        for _ in range(0 if prev_totals is None else _TRUNK_SWEEPS):
            table_counts = trunk.sweep(customers, table_counts, prev_totals, rng)
        seatings.append((trunk.shard.counts(table_counts, customers), table_counts))
    return shard_row | {
        "shard": shard_id,
        "totals": trunk.shard.totals(
            *(values for seating in seatings for values in seating)
        ),
        "seatings": [squeeze(np.concatenate(seating)) for seating in seatings],
        "senders": [row["sender"] for row in rows],
        "ordered": [*map(squeeze_sorted, requested)],
    }


def _reply_batches(
    plan: ShardingPlan, prior: PitmanYorPrior, totals: np.ndarray, batches: Batches
) -> Batches:
    """Yield replies with each requested dish's per-sample probabilities, then its word count."""
    for row in iter_rows(batches):
        shard = Shard(row, plan.contexts)
        sample_probs, _ = TrunkRestaurants(shard, prior, plan.uniform).chances(
            row["seatings"], totals
        )
        values = np.vstack(
            [sample_probs, shard.word_counts()[shard.keys // plan.contexts.size]]
        ).T
        replies = [
            zstandard.compress(values[unsqueeze_sorted(dishes)].tobytes(), 1)
            for dishes in row["ordered"]
        ]
        yield pa.record_batch(
            [row["senders"], [row["shard"]] * len(replies), replies], _REPLY_SCHEMA
        )


def _load_shard(
    plan: ShardingPlan, prior: PitmanYorPrior, samples: int, model: pa.Table
) -> tuple[dict, ShardRestaurants, np.ndarray]:
    """Deserialize a branch shard and its trunk replies into (row, restaurants, reply values)."""
    # The shard's own row has a null sender, so it sorts last.
    *replies, row = model.sort_by("sender").to_pylist() or [
        {"trie": Trie.empty().packed(), "seatings": []}
    ]
    shard = ShardRestaurants(Trie.unpacked(row["trie"]), plan.contexts, prior)
    values = np.frombuffer(
        b"".join(zstandard.decompress(reply["values"]) for reply in replies)
    )
    senders = plan.trunk_shard_of(shard.trie.words[shard.dishes // plan.contexts.size])
    reply_values = np.empty((samples + 1, len(senders)))
    reply_values[:, np.argsort(senders, kind="stable")] = values.reshape(
        -1, samples + 1
    ).T
    return row, shard, reply_values


def _score_branches(
    plan: ShardingPlan,
    prior: PitmanYorPrior,
    samples: int,
    scoring_batches: pa.Table,
    model: pa.Table,
) -> Batches:
    """For each batch, yield a row per document and a row per trigram the trunk must resolve."""
    row, shard, reply_values = _load_shard(plan, prior, samples, model)
    predictor = Predictor(shard, row["seatings"], reply_values[:-1], reply_values[-1])
    del row, shard
    for batch in iter_rows(scoring_batches.to_batches()):
        query_trie = Trie.unpacked(batch["trie"])
        doc_idx = unsqueeze(batch["docs"][0])
        doc_ids = unsqueeze_sorted(batch["docs"][1])
        probs, word_counts, unresolved_idx, codes, contexts, backoff_weights = (
            predictor.predict(query_trie)
        )
        counts = query_trie.counts.copy()
        counts[unresolved_idx], probs[unresolved_idx] = 0, 1
        yield _partial_scores_batch(
            _sum_scores(plan, doc_ids, doc_idx, counts, word_counts, probs)
        )
        yield _partial_scores_batch(
            {
                "doc_id": doc_ids[doc_idx[unresolved_idx]],
                "n_tokens": query_trie.counts[unresolved_idx],
                "shard": plan.trunk_shard_of(codes).astype(np.int32),
                "code": codes,
                "context": contexts,
                "left": pa.ListArray.from_arrays(
                    np.arange(len(unresolved_idx) + 1) * samples,
                    backoff_weights.T.ravel(),
                ),
            }
        )


def _score_trunk(
    plan: ShardingPlan,
    prior: PitmanYorPrior,
    totals: np.ndarray,
    unresolved: pa.Table,
    model: pa.Table,
) -> pa.Table:
    empty_row = dict.fromkeys(["words", "keys", "counts"], squeeze(np.zeros(0)))
    (row,) = model.to_pylist() or [empty_row | {"seatings": []}]
    shard = Shard(row, plan.contexts)
    sample_probs, backoff = TrunkRestaurants(shard, prior, plan.uniform).chances(
        row["seatings"], totals
    )
    word_idx = index_in_sorted(shard.words, unresolved["code"].to_numpy())
    context = unresolved["context"].to_numpy()
    counts = unresolved["n_tokens"].to_numpy()
    branch_backoff = (
        unresolved["left"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(totals))
        .T
    )
    key_idx = index_in_sorted(shard.keys, word_idx * plan.contexts.size + context)
    matched = np.flatnonzero(key_idx >= 0)
    unmatched = np.flatnonzero(key_idx < 0)
    probs = np.empty(len(word_idx))
    probs[matched] = (
        branch_backoff[:, matched] * sample_probs[:, key_idx[matched]]
    ).mean(axis=0)
    probs[unmatched] = ngrams.backoff_probabilities(
        shard,
        sample_probs,
        backoff,
        plan.uniform,
        word_idx[unmatched],
        context[unmatched],
        branch_backoff[:, unmatched],
    )
    doc_ids, doc_idx = np.unique(unresolved["doc_id"].to_numpy(), return_inverse=True)
    return pa.table(
        _sum_scores(
            plan, doc_ids, doc_idx, counts, shard.word_counts()[word_idx], probs
        ),
        _SCORES_SCHEMA,
    )


def _sum_scores(
    plan: ShardingPlan,
    doc_ids: np.ndarray,
    doc_idx: np.ndarray,
    counts: np.ndarray,
    word_counts: np.ndarray,
    probs: np.ndarray,
) -> dict[str, np.ndarray]:
    values = (1, word_counts > 0, plan.base_scores(word_counts), np.log10(probs))
    n_tokens, n_known, *scores = (
        np.bincount(doc_idx, counts * value) for value in values
    )
    sums = [n_tokens.astype(np.int64), n_known.astype(np.int64), *scores]
    return dict(zip(_SCORES_SCHEMA.names, [doc_ids, *sums]))


def _partial_scores_batch(columns: dict) -> pa.RecordBatch:
    """Build a batch of partial scores, filling missing columns with nulls."""
    n_rows = len(columns["doc_id"])
    return pa.record_batch(
        {
            f.name: columns.get(f.name, pa.nulls(n_rows, f.type))
            for f in _PARTIAL_SCORES_SCHEMA
        }
    )
