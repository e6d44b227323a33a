"""Task-local Gibbs sampling and prediction for one shard of a Pitman-Yor language model.

Uses Chinese restaurant process terminology: a restaurant is a context, and a dish is a word in
that context. The hierarchy runs from the trunk (shortest contexts) through branches to twigs.

`ShardRestaurants` holds complete restaurants. Its tables contribute customers to trunk dishes,
whose probabilities are passed in. `TrunkRestaurants` holds a subset of the dishes of every trunk
restaurant, and takes those restaurants' global totals as input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from curbflow.llm.arrays import distinct, factorize, index_in_sorted, unsqueeze
from curbflow.llm.contexts import ContextTree
from curbflow.llm.ngrams import Shard, interpolate_probabilities
from curbflow.llm.seating import sample_table_counts
from curbflow.llm.trigrams import Trie

# Table counts per dish at the branch level and at the twig level.
Seating = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PitmanYorPrior:
    """A discount (between 0 and 1) and a positive strength for contexts of 0, 1 and 2 words."""

    discounts: tuple[float, float, float] = (0.7, 0.85, 0.9)
    strengths: tuple[float, float, float] = (10.0, 30.0, 30.0)


class _GroupedCounts:
    """Sums counts grouped by a fixed `index`. Most counts are 1, so group sizes are cached."""

    def __init__(self, index: np.ndarray):
        self._index = index

    def sums(self, counts: np.ndarray) -> np.ndarray:
        sums = self._sizes.astype(np.int64)
        idx = np.flatnonzero(counts != 1)
        np.add.at(sums, self._index[idx], counts[idx] - 1)
        return sums

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.bincount(self._index).astype(np.int32)


class _RestaurantLevel:
    """The dishes at one level of the hierarchy, each with its `restaurant` and `parent` dish.

    A restaurant of depth 0 is a placeholder for a context that ends before this level. Its discount
    of 1 gives each customer a table, so counts and probabilities pass through unchanged.
    """

    def __init__(
        self,
        restaurant: np.ndarray,
        parent: np.ndarray,
        depth: np.ndarray,
        prior: PitmanYorPrior,
    ):
        self.restaurant, self.parent = restaurant, parent
        self._by_restaurant = _GroupedCounts(restaurant)
        self._by_parent = _GroupedCounts(parent)
        self._depth = depth.astype(np.int8)
        self._dish_depth = self._depth[restaurant]
        self._discounts = np.array([1.0, *prior.discounts[1:]])
        self._strengths = np.array(prior.strengths, float)

    def passed_up(self, tables: np.ndarray) -> np.ndarray:
        return self._by_parent.sums(tables)

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        tables = customers.copy()
        idx = np.flatnonzero(customers > 1)
        tables[idx] = customers[idx] ** self._discounts[self._dish_depth[idx]]
        return tables

    def chances(
        self, customers: np.ndarray, tables: np.ndarray, parent_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each dish and the backoff weight of each restaurant."""
        normalizer = self._strengths.take(self._depth)
        backoff = self._discounts.take(self._depth)
        backoff *= self._by_restaurant.sums(tables)
        backoff += normalizer
        normalizer += self._by_restaurant.sums(customers)
        probs = parent_probs.take(self.parent)
        probs *= backoff.take(self.restaurant)
        probs += customers
        probs -= self._discounts.take(self._dish_depth) * tables
        probs /= normalizer.take(self.restaurant)
        return probs, backoff / normalizer

    def drawn_chances(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        parent_probs: np.ndarray,
        idx: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the probabilities of the dishes at `idx`."""
        restaurant = self.restaurant[idx]
        depth = self._dish_depth[idx]
        discount = self._discounts[depth]
        strength = self._strengths[depth]
        dish_weight = rng.standard_gamma(customers[idx] - discount * tables[idx])
        new_table_weight = (
            strength + discount * self._by_restaurant.sums(tables)[restaurant]
        )
        normalizer = strength + self._by_restaurant.sums(customers)[restaurant]
        return (
            dish_weight + new_table_weight * parent_probs[self.parent[idx]]
        ) / normalizer

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        total_tables = self._by_restaurant.sums(tables)
        resampled = customers.copy()
        multi_customer_idx = np.flatnonzero(customers > 1)
        for depth in (1, 2):
            idx = multi_customer_idx[self._dish_depth[multi_customer_idx] == depth]
            discount = self._discounts[depth]
            strength = self._strengths[depth]
            new_table_weight = strength + discount * (
                total_tables[self.restaurant[idx]] - tables[idx]
            )
            resampled[idx] = sample_table_counts(
                customers[idx],
                new_table_weight,
                parent_probs[self.parent[idx]],
                discount,
                rng,
            )
        return resampled


class Prediction(NamedTuple):
    """The probability (`chance`) and training count (`seen`) for each entry of a query batch.

    Entries at the `unsettled` indices back off to a trunk dish with no customers from this shard.
    Their probability is the backoff weight `left` (per sample) times the probability of the word
    `code` given the trunk `context`.
    """

    chance: np.ndarray
    seen: np.ndarray
    unsettled: np.ndarray
    code: np.ndarray
    context: np.ndarray
    left: np.ndarray


class ShardRestaurants:
    """The branch and twig restaurants of one shard. `dishes` holds their parent trunk dishes,
    encoded as `word_index * trunk.size + context`."""

    def __init__(self, trie: Trie, trunk: ContextTree, prior: PitmanYorPrior):
        self.trie, self.trunk = trie, trunk
        context, branch_word = trie.split(trie.branches)
        branch_of_twig, twig_word = trie.split(trie.twigs)
        twig, word = trie.split(trie.entries)
        keys = branch_of_twig[twig] * len(trie.words) + word
        self.branch_entries, parent = factorize(keys)
        self.twigs = _RestaurantLevel(twig, parent, 2 * (twig_word > 0), prior)
        branch, word = trie.split(self.branch_entries)
        self.dishes, parent = factorize(word * trunk.size + context[branch])
        self.branches = _RestaurantLevel(
            branch, parent, (trunk.depth[context] + 1) * (branch_word > 0), prior
        )

    def first_seating(self) -> Seating:
        """Initialize table counts to `customers ** discount`, which is close to the posterior."""
        twig_tables = self.twigs.first_tables(self.trie.counts)
        return (
            self.branches.first_tables(self.twigs.passed_up(twig_tables)),
            twig_tables,
        )

    def seating(self, serialized: Sequence[bytes]) -> Seating:
        return tuple(np.split(unsqueeze(serialized), [len(self.branch_entries)]))

    def sweep(
        self, seating: Seating, base_probs: np.ndarray, rng: np.random.Generator
    ) -> Seating:
        """Sample each branch's word probabilities, making its twigs conditionally independent, then
        resample all table counts bottom-up. `base_probs` holds the probabilities of `dishes`.
        """
        branch_tables, twig_tables = seating
        customers = self.twigs.passed_up(twig_tables)
        sampled_probs = np.zeros(len(branch_tables))
        # A dish with one customer always has one table, regardless of the parent probability.
        idx = distinct(self.twigs.parent[self.trie.counts > 1])
        sampled_probs[idx] = self.branches.drawn_chances(
            customers, branch_tables, base_probs, idx, rng
        )
        twig_tables = self.twigs.reseat(
            self.trie.counts, twig_tables, sampled_probs, rng
        )
        customers = self.twigs.passed_up(twig_tables)
        return (
            self.branches.reseat(customers, branch_tables, base_probs, rng),
            twig_tables,
        )

    def tokens_per_dish(self) -> np.ndarray:
        return self.branches.passed_up(self.twigs.passed_up(self.trie.counts))


class Predictor:
    """Averages a shard's predictions over sampled seatings, given the probabilities (`base_probs`)
    and training counts (`seen`) of its trunk dishes."""

    def __init__(
        self,
        shard: ShardRestaurants,
        seatings: list,
        base_probs: np.ndarray,
        seen: np.ndarray,
    ):
        trie, num_samples = shard.trie, len(base_probs)
        self._trie = trie
        self._trunk_size = shard.trunk.size
        self._base = base_probs
        self._seen = seen
        self._branch_entries = shard.branch_entries
        self._dishes = shard.dishes
        self._dish_of = shard.branches.parent

        # A trailing sentinel slot handles index -1, which marks keys missing from this shard.
        self._mean = np.zeros(len(trie.entries) + 1)
        self._on_branch = np.empty((num_samples, len(shard.branch_entries)))
        self._branch_backoff = np.ones((num_samples, len(trie.branches) + 1))
        self._twig_backoff = np.ones((num_samples, len(trie.twigs) + 1))
        for sample, (branch_tables, twig_tables) in enumerate(
            map(shard.seating, seatings)
        ):
            self._on_branch[sample], self._branch_backoff[sample, :-1] = (
                shard.branches.chances(
                    shard.twigs.passed_up(twig_tables),
                    branch_tables,
                    base_probs[sample],
                )
            )
            probs, self._twig_backoff[sample, :-1] = shard.twigs.chances(
                trie.counts, twig_tables, self._on_branch[sample]
            )
            self._mean[:-1] += probs / num_samples
        self._seen_of_entry = np.append(seen[self._dish_of][shard.twigs.parent], 0)

    def predict(self, query: Trie) -> Prediction:
        trie = self._trie
        local_word = index_in_sorted(trie.words, query.words)
        context, branch_word = query.split(query.branches)
        local_branch = trie.find(trie.branches, context, local_word[branch_word])
        branch, twig_word = query.split(query.twigs)
        local_twig = trie.find(trie.twigs, local_branch[branch], local_word[twig_word])
        twig, word = query.split(query.entries)
        entry = trie.find(trie.entries, local_twig[twig], local_word[word])
        probs = self._mean[entry]
        train_counts = self._seen_of_entry[entry]

        # Unseen trigrams back off to the longest context in which the word was observed.
        idx = np.flatnonzero(entry < 0)
        backoff = self._twig_backoff[:, local_twig[twig[idx]]]
        branch = branch[twig[idx]]
        word = word[idx]
        entry = trie.find(self._branch_entries, local_branch[branch], local_word[word])
        found = entry >= 0
        probs[idx[found]] = (backoff[:, found] * self._on_branch[:, entry[found]]).mean(
            axis=0
        )
        train_counts[idx[found]] = self._seen[self._dish_of[entry[found]]]

        idx = idx[~found]
        branch = branch[~found]
        word = word[~found]
        backoff = backoff[:, ~found] * self._branch_backoff[:, local_branch[branch]]
        dish = index_in_sorted(
            self._dishes, local_word[word] * self._trunk_size + context[branch]
        )
        found = dish >= 0
        probs[idx[found]] = (backoff[:, found] * self._base[:, dish[found]]).mean(
            axis=0
        )
        train_counts[idx[found]] = self._seen[dish[found]]
        codes = query.words[word[~found]]
        contexts = context[branch[~found]]
        return Prediction(
            probs, train_counts, idx[~found], codes, contexts, backoff[:, ~found]
        )


class TrunkRestaurants:
    """One shard of the trunk. `totals` holds each restaurant's global customer and table counts."""

    def __init__(self, shard: Shard, prior: PitmanYorPrior, uniform_prob: float):
        self.shard = shard
        self._prior = prior
        self._uniform = uniform_prob

    def first_seating(self, branch_customers: np.ndarray) -> np.ndarray:
        """Initialize table counts like `ShardRestaurants`, given each dish's customers from branches."""
        tables = np.ones(len(branch_customers), np.int64)
        for level, discount in reversed(
            list(zip(self.shard.levels, self._prior.discounts))
        ):
            tables[level] = (
                self.shard.counts(tables, branch_customers)[level] ** discount
            )
        return tables

    def sweep(
        self,
        branch_customers: np.ndarray,
        tables: np.ndarray,
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample word probabilities top-down, then resample table counts bottom-up."""
        shard, prior = self.shard, self._prior
        total_customers, total_tables = totals[:, shard.context]
        customers = shard.counts(tables, branch_customers)
        base_probs = np.full(len(tables), self._uniform)
        sampled_probs = np.empty(len(tables))
        tables = tables.copy()
        levels = list(zip(shard.levels, prior.discounts, prior.strengths))
        for (level, discount, strength), child_level in zip(levels, shard.levels[1:]):
            dish_weight = rng.standard_gamma(
                customers[level] - discount * tables[level]
            )
            backoff_mass = (strength + discount * total_tables[level]) * base_probs[
                level
            ]
            sampled_probs[level] = (dish_weight + backoff_mass) / (
                strength + total_customers[level]
            )
            base_probs[child_level] = sampled_probs[shard.parent[child_level]]
        for level, discount, strength in reversed(levels):
            new_table_weight = strength + discount * np.maximum(
                total_tables[level] - tables[level], 0
            )
            resampled = sample_table_counts(
                customers[level], new_table_weight, base_probs[level], discount, rng
            )
            np.add.at(customers, shard.parent[level], resampled - tables[level])
            tables[level] = resampled
        return tables

    def chances(
        self, seatings: list, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return dish probabilities and restaurant backoff weights for each sample, computed from
        its serialized customer and table counts."""
        shard = self.shard
        depth = self.shard.contexts.depth
        discount, strength = np.array([self._prior.discounts, self._prior.strengths])[
            :, depth
        ]
        normalizer = strength + totals[:, 0]
        discounted_probs = np.empty((len(totals), len(shard.keys)))
        for sample, seating in enumerate(seatings):
            customers, tables = unsqueeze(seating).reshape(2, -1)
            dish_weight = customers - discount[shard.context] * tables
            discounted_probs[sample] = dish_weight / normalizer[sample, shard.context]
        backoff = (strength + discount * totals[:, 1]) / normalizer
        return (
            interpolate_probabilities(shard, discounted_probs, backoff, self._uniform),
            backoff,
        )
