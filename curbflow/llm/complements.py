"""Sequence packing plans computed from a histogram of piece lengths.

A plan is a list of patterns with repeat counts. Plan size and planning time depend only on the
sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `pieces` maps length to count per sequence."""

    pieces: dict[int, int]
    repeats: int


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Pack `counts[length]` pieces of each length into patterns. The last index is the capacity.

    Lengths are processed in descending order. Each piece is combined with up to three others that
    exactly fill the sequence, while available. Pieces with no exact complement use best fit.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    patterns, residuals = [], np.zeros_like(counts)
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            pattern = inventory.exact_pattern(length, capacity - length)
            if pattern:
                patterns.append(pattern)
            else:
                residuals[length] = inventory.counts[length]
                pattern = PackingPattern({length: 1}, int(residuals[length]))
            inventory.consume(pattern)
    return patterns + best_fit(residuals)


def best_fit(counts: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing all sequences of a pattern at once."""
    capacity = len(counts) - 1
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(gap: int, pattern: PackingPattern) -> None:
        if pattern.repeats:
            patterns_by_gap[gap].append(pattern)
            insort(gaps, gap)

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(gaps, length)
            is_new = best_index == len(gaps)
            gap = capacity if is_new else gaps.pop(best_index)
            pieces, repeats = (
                PackingPattern({}, remaining) if is_new else patterns_by_gap[gap].pop()
            )
            per_seq = min(gap // length, remaining)
            filled = min(repeats, remaining // per_seq)
            add_pattern(
                gap - per_seq * length,
                PackingPattern({**pieces, length: per_seq}, filled),
            )
            add_pattern(gap, PackingPattern(pieces, 0 if is_new else repeats - filled))
            remaining -= filled * per_seq
    return [pattern for patterns in patterns_by_gap.values() for pattern in patterns]


class _PieceInventory:
    """Remaining piece counts, with an index of the total lengths they can form.

    `_ways[n][total]` counts the ordered n-tuples of available lengths that sum to `total`.
    Totals are small integers used directly as array indices, so looking up a gap is O(1).
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self._ways = [np.eye(1, len(counts), dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], counts > 0)[: len(counts)])

    def exact_pattern(self, length: int, gap: int) -> PackingPattern | None:
        """Find an exact fit for `length` with the fewest pieces, repeated as inventory allows."""
        for size in range(len(self._ways)):
            for complement in self._combinations(gap, size):
                pieces = Counter((length, *complement))
                if repeats := min(
                    self.counts[piece_len] // needed
                    for piece_len, needed in pieces.items()
                ):
                    return PackingPattern(dict(pieces), int(repeats))
        return None

    def consume(self, pattern: PackingPattern) -> None:
        for length, per_seq in pattern.pieces.items():
            self.counts[length] -= per_seq * pattern.repeats
            if not self.counts[length]:
                self._forget(length)

    def _combinations(self, total: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of `size` available lengths that sum to `total`, most balanced first.

        Short pieces can fill almost any gap, so this order saves them for last.
        """
        if not self._ways[size][total]:
            return
        if size == 0:
            yield ()
            return
        remainder_ways = self._ways[size - 1][total::-1]
        candidates = np.flatnonzero(self._ways[1][: total + 1] * remainder_ways)
        for longest in candidates[candidates * size >= total].tolist():
            for others in self._combinations(total - longest, size - 1):
                yield (longest, *others)

    def _forget(self, length: int) -> None:
        """Remove all tuples containing `length`, at any multiplicity, from the index."""
        for size, binomials in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(binomials, 1):
                shifted = self._ways[size][multiplicity * length :]
                shifted -= coefficient * self._ways[size - multiplicity][: len(shifted)]
