from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from curbflow.llm import quality, queries, relays
from curbflow.llm.contexts import ContextTree, WordTokenizer
from curbflow.llm.kneser_ney import KneserNey
from curbflow.llm.pitman_yor import PitmanYor
from curbflow.llm.restaurants import ShardRestaurants, PitmanYorPrior
from curbflow.llm.seating import sample_table_counts, min_log_concave_opening
from curbflow.llm.stirling import log_stirling
from curbflow.llm.trigrams import Trie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, sample_data_dir, collect_sorted_tuples

END_TOKEN = " "


def trigrams(text: str | None) -> list[tuple[str, ...]]:
    """Return one n-gram per token, with up to two preceding tokens as context."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(1, len(tokens))]


class ReferenceKneserNey:
    def __init__(self, texts: list[str]):
        self.counts = Counter(ngram for text in texts for ngram in trigrams(text))
        for order in (3, 2):
            self.counts.update(
                ngram[1:] for ngram in list(self.counts) if len(ngram) == order
            )
        self.followers, self.sums = defaultdict(list), {}
        for ngram, count in self.counts.items():
            self.followers[ngram[:-1]].append(count)
        self.discounts = {order: self._discounts(order) for order in (1, 2, 3)}

    def _discounts(self, order: int) -> list[float]:
        n = Counter(
            count for ngram, count in self.counts.items() if len(ngram) == order
        )
        return [
            0,
            *(
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ),
        ]

    def chance(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.chance(ngram[1:])
        follower_counts = self.followers[ngram[:-1]]
        if not follower_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = self.counts[ngram]
        if ngram[:-1] not in self.sums:
            self.sums[ngram[:-1]] = sum(
                discounts[min(c, 3)] for c in follower_counts
            ), sum(follower_counts)
        discount_mass, total = self.sums[ngram[:-1]]
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / total

    def perplexity(self, text: str | None) -> float:
        return math.exp(
            -np.mean([math.log(self.chance(ngram)) for ngram in trigrams(text)])
        )


@pytest.mark.parametrize("shards, tokens_per_task", [(3, 10**6), (70, 60)])
def test_kneser_ney_matches_reference(spark, shards, tokens_per_task):
    train_texts = [random_text(seed, 10 + seed, 600) for seed in range(50)] + [
        "",
        random_text(3, 13, 600),
    ]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 80, 900) for seed in range(60, 70)),
        train_texts[7],
    ]
    docs = documents(spark, enumerate(train_texts))
    model = KneserNey.train(docs, WordTokenizer(), shards, tokens_per_task)
    scored = model.perplexities(
        with_conflicting_columns(documents(spark, enumerate(eval_texts)))
    )
    reference = ReferenceKneserNey(train_texts)
    assert [x for _, _, x in collect_sorted_tuples(scored)] == pytest.approx(
        [*map(reference.perplexity, eval_texts)]
    )


def test_quality_model_keeps_rare_word_contexts(spark):
    # Synthetic corpus with over 70,000 distinct words, most of which occur once.
    rare_text = " ".join(f"r{number}" for number in range(70_000))
    train_texts = [rare_text, *(random_text(seed, 300, 5000) for seed in range(60))]
    eval_texts = [
        rare_text,
        train_texts[5],
        random_text(99, 400, 8000),
        " ".join(rare_text.split()[:500][::-1]),
    ]
    model = KneserNey.train(
        documents(spark, enumerate(train_texts)), quality.WORD_TOKENIZER
    )
    scored = model.perplexities(documents(spark, enumerate(eval_texts)))
    reference = ReferenceKneserNey(train_texts)
    assert [x for _, _, x in collect_sorted_tuples(scored)] == pytest.approx(
        [*map(reference.perplexity, eval_texts)]
    )


def exact_table_count_probs(
    customers: int, new_table_weight: float, base_prob: float, discount: float
) -> np.ndarray:
    """Return the probabilities of 1, 2, ... tables by enumerating all seating arrangements."""
    weights = Counter({(): 1.0})
    for _ in range(customers):
        prev_weights, weights = weights, Counter()
        for sizes, weight in prev_weights.items():
            weights[tuple(sorted((*sizes, 1)))] += (
                weight * (new_table_weight + discount * len(sizes)) * base_prob
            )
            for i, size in enumerate(sizes):
                new_sizes = tuple(sorted((*sizes[:i], size + 1, *sizes[i + 1 :])))
                weights[new_sizes] += weight * (size - discount)
    count_weights = np.bincount(
        [len(sizes) for sizes in weights], list(weights.values())
    )[1:]
    return count_weights / count_weights.sum()


def draws(
    customers: int, new_table_weight: float, base_prob: float, discount: float
) -> np.ndarray:
    repeated_args = [
        np.full(40_000, value) for value in (customers, new_table_weight, base_prob)
    ]
    return sample_table_counts(*repeated_args, discount, np.random.default_rng(1))


@pytest.mark.parametrize(
    "case", [(1, 5.0, 0.1, 0.5), (6, 2.0, 0.4, 0.8), (12, 300.0, 0.01, 0.3)]
)
def test_sampled_table_counts_match_chinese_restaurant_process(case):
    frequencies = np.bincount(draws(*case), minlength=case[0] + 1)[1:] / 40_000
    assert frequencies == pytest.approx(exact_table_count_probs(*case), abs=0.01)


@cache
def stirling_row(discount: float, customers: int) -> np.ndarray:
    """Compute log S(customers, t) for t >= 1 using the generalized Stirling recurrence."""
    row = np.zeros(1)
    for n in range(1, customers):
        existing_table_term = row + np.log(n - discount * np.arange(1, n + 1))
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


def table_count_log_weights(
    customers: int, new_table_weight: float, base_prob: float, discount: float
) -> np.ndarray:
    new_table_term = np.log(
        (new_table_weight + discount * np.arange(customers)) * base_prob
    ).cumsum()
    return stirling_row(discount, customers) + new_table_term


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.7, 0.75, 0.8, 0.85, 0.9, 0.99])
@pytest.mark.parametrize("customers", [129, 1025, 5000])
def test_log_stirling_accuracy_and_log_concavity_threshold(discount, customers):
    actual = log_stirling(
        discount, np.full(customers, customers), np.arange(1, customers + 1)
    )
    error = np.abs(actual - stirling_row(discount, customers)).max()
    assert error < (1e-8 if discount <= 0.9 else 1e-6)
    if (new_table_weight := min_log_concave_opening(discount) / 2 + 1e-6) < math.inf:
        assert (
            np.diff(
                table_count_log_weights(customers, new_table_weight, 1.0, discount), 2
            ).max()
            < 1e-9
        )


@pytest.mark.parametrize("customers", [128, 129, 5000])
@pytest.mark.parametrize(
    "case",
    [
        (30.0, 1e-6, 0.9),
        (30.0, 0.9, 0.9),
        (3e3, 0.01, 0.8),
        (2e4, 0.1, 0.7),
        (1e7, 0.5, 0.85),
    ]
    + [(0.1, 0.5, 0.1), (0.5, 0.99, 0.95)],
)
def test_samples_match_exact_cdf_for_large_customer_counts(customers, case):
    log_weights = table_count_log_weights(customers, *case)
    exact_cdf = np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum()
    empirical_cdf = (
        np.bincount(draws(customers, *case), minlength=customers + 1)[1:].cumsum()
        / 40_000
    )
    assert np.abs(empirical_cdf - exact_cdf).max() < 0.01


class ReferencePitmanYor:
    """In-memory hierarchical Pitman-Yor model with one Chinese restaurant process per context.

    Table counts are fixed: a word with c customers gets int(c ** discount) tables.
    """

    def __init__(self, texts: list[str], prior: PitmanYorPrior):
        self.prior, self.tables = prior, Counter()
        self.customers = Counter(ngram for text in texts for ngram in trigrams(text))
        self.totals = defaultdict(lambda: np.zeros(2))
        for order in (3, 2, 1):
            for ngram in [ngram for ngram in self.customers if len(ngram) == order]:
                self.tables[ngram] = int(
                    self.customers[ngram] ** prior.discounts[order - 1]
                )
                self.customers[ngram[1:]] += self.tables[ngram]
                self.totals[ngram[:-1]] += self.customers[ngram], self.tables[ngram]
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.tables) + 1)

    def chance(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return self.uniform
        depth = len(ngram) - 1
        discount = self.prior.discounts[depth]
        strength = self.prior.strengths[depth]
        customers, tables = self.totals[ngram[:-1]]
        discounted_count = self.customers[ngram] - discount * self.tables[ngram]
        backoff_mass = (strength + discount * tables) * self.chance(ngram[1:])
        return (discounted_count + backoff_mass) / (strength + customers)

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in trigrams(text))


@pytest.mark.parametrize(
    "shards, tokens_per_task, fan_out", [(3, 10**6, 128), (2, 150, 128), (2, 150, 3)]
)
def test_pitman_yor_matches_reference_across_sharding_and_fan_out(
    spark, monkeypatch, shards, tokens_per_task, fan_out
):
    monkeypatch.setattr(relays, "FAN_OUT", fan_out)
    train_texts = [random_text(seed, 10 + seed, 600) for seed in range(50)] + [
        "",
        random_text(3, 13, 600),
    ] * 9
    eval_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 80, 900) for seed in range(60, 70)),
        train_texts[7],
    ]
    eval_texts += ["never seen " * 20] * 100
    docs = documents(spark, enumerate(train_texts))
    model = PitmanYor.train(docs, PitmanYorPrior(), 0, 0, 1, shards, tokens_per_task)
    assert (model.layout.contexts.size > 1) == (tokens_per_task == 150)
    actual = collect_sorted_tuples(
        model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
    )
    reference = ReferencePitmanYor(train_texts, PitmanYorPrior())
    assert [score for _, score in actual] == pytest.approx(
        [*map(reference.score, eval_texts)], rel=1e-9
    )


def test_gibbs_sweeps_approximate_exact_posterior():
    """One parent context has two child contexts, with word counts {x: 3} and {x: 2, y: 2}."""
    prior = PitmanYorPrior()
    base_probs = np.array([0.3, 0.05])
    n_copies = 50_000

    def compute_seating_weight(
        depth: int, customers: list[int], tables: list[int]
    ) -> float:
        d = prior.discounts[depth]
        strength = prior.strengths[depth]
        stirling_product = np.exp(
            sum(stirling_row(d, c)[t - 1] for c, t in zip(customers, tables))
        )
        table_idx = np.arange(sum(tables))
        customer_idx = np.arange(sum(customers))
        return (
            stirling_product
            * np.prod(strength + d * table_idx)
            / np.prod(strength + customer_idx)
        )

    exact_weights = {
        (x, y, a, b, c): compute_seating_weight(2, [3], [a])
        * compute_seating_weight(2, [2, 2], [b, c])
        * compute_seating_weight(1, [a + b, c], [x, y])
        * np.prod(base_probs ** [x, y])
        for a, b, c in product([1, 2, 3], [1, 2], [1, 2])
        for x, y in product(range(1, a + b + 1), range(1, c + 1))
    }
    vocab_size = n_copies + 1
    parent_ids = np.arange(n_copies)[:, None]
    child_keys = parent_ids * vocab_size + [1, 2]
    entry_keys = (2 * parent_ids + [0, 1, 1]) * vocab_size + [1, 1, 2]
    trie_arrays = parent_ids + 1, child_keys, entry_keys, np.tile([3, 2, 2], n_copies)
    context_tree = ContextTree(np.zeros(0, np.int64), (0, 0))
    shard = ShardRestaurants(
        Trie(np.arange(vocab_size), *map(np.ravel, trie_arrays)), context_tree, prior
    )
    seating, rng = shard.first_seating(), np.random.default_rng(1)
    for _ in range(4):
        seating = shard.sweep(seating, base_probs, rng)
    sample_counts = Counter(
        map(
            tuple,
            np.hstack([tables.reshape(n_copies, -1) for tables in seating]).tolist(),
        )
    )
    total = sum(exact_weights.values())
    errors = [
        abs(sample_counts[key] / n_copies - weight / total)
        for key, weight in exact_weights.items()
    ]
    assert sample_counts.keys() <= exact_weights.keys() and sum(errors) / 2 < 0.01


def test_singleton_bigrams_are_kept_as_contexts(spark):
    common_texts = [random_text(seed, 2000, 2000) for seed in range(20)]
    docs = documents(
        spark, enumerate([*common_texts, "one rare left", "other rare right"])
    )
    eval_docs = documents(spark, enumerate(["one rare left", "other rare left"]))
    scores = dict(
        collect_sorted_tuples(
            PitmanYor.train(docs, min_shards=4).score(eval_docs), "doc_id", "score"
        )
    )
    assert scores[0] > scores[1] + 0.1


@pytest.mark.parametrize("tokens_per_task", [10**6, 1000])
def test_pitman_yor_probabilities_sum_to_one(spark, tokens_per_task):
    """Texts of up to six words, each "a", "b" or unknown, cover nearly all the probability mass."""
    train_docs = documents(spark, enumerate(["", "", "a", "b", "", "a b", ""] * 300))
    model = PitmanYor.train(
        train_docs, PitmanYorPrior((0.1,) * 3, (0.1,) * 3), 1, 2, 1, 2, tokens_per_task
    )
    texts, level = [], [""]
    for _ in range(7):
        texts, level = texts + level, [
            f"{text} {word}" for text in level for word in "abz"
        ]
    scores = dict(
        collect_sorted_tuples(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    assert sum(10**score for score in scores.values()) == pytest.approx(1, abs=1e-6)
    assert 10 ** scores[0] == pytest.approx(4 / 7, abs=0.01)
    assert not np.array_equal(*model.totals)


def test_sample_data_counts_are_exact_and_model_beats_unigram_baseline(spark):
    tokens = {
        row["doc_id"]: [*split_words(row["text"]), END_TOKEN]
        for row in sample_rows("documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens}
    counts = Counter(
        word
        for doc_id, words in tokens.items()
        if not held_out[doc_id]
        for word in words
    )
    total = counts.total()
    actual = collect_dicts(
        queries.language_model_scores(spark, sample_data_dir("sf0.01"))
    )
    assert sorted(row["doc_id"] for row in actual) == sorted(tokens)
    for row in actual:
        train_counts = np.array([counts[word] for word in tokens[row["doc_id"]]])
        assert (row["held_out"], row["train_tokens"]) == (
            held_out[row["doc_id"]],
            total,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(train_counts),
            (train_counts > 0).sum(),
        )
        unigram_score = np.log10(
            (train_counts + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-12)
    held_out_rows = [row for row in actual if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > 0.97 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_edge_case_rows_and_skewed_word_counts(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "two words")] * 2,
        (21, "hot " * 400_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = PitmanYor.train(
        docs, burn_in=1, samples=1, min_shards=2, tokens_per_task=100_000
    )
    actual = {row["doc_id"]: row for row in collect_dicts(model.score(docs))}
    expected = {doc_id: len(split_words(text)) + 1 for doc_id, text in rows} | {20: 6}
    assert {doc_id: row["n_known"] for doc_id, row in actual.items()} == expected
    assert actual[20]["score"] == pytest.approx(2 * actual[4]["score"])
    assert all(1 <= row["perplexity"] < math.inf for row in actual.values())


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    model = PitmanYor.train(empty_docs, burn_in=0, samples=1)
    assert model.score(empty_docs).count() == 0
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
