"""Permutation index for one segment of vectors, built and searched within a single task.

Nearby vectors rank the pivots in a similar order. Each vector is represented by a ranked list of
its nearest pivots, and is stored in each of those pivots' posting lists along with the pivot's rank
(Amato and Savino, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from curbflow.llm.arrays import lengths_to_offsets, ranges

_VECTOR_BATCH_SIZE = 1024
_CENTROID_ITERATIONS = 8


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return each vector's top `depth` pivots by descending cosine. Pivots must be unit vectors."""
    results = []
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        distance = -(vectors[start : start + _VECTOR_BATCH_SIZE] @ pivots.T)
        nearest = np.argpartition(distance, depth - 1, axis=1)[:, :depth]
        order = np.argsort(
            np.take_along_axis(distance, nearest, axis=1), axis=1, kind="stable"
        )
        results.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(results)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))


@dataclass(frozen=True)
class VectorSpace:
    """Pivots and centroids for one vector dimensionality. Region ids start at `first_region`."""

    pivots: np.ndarray
    depth: int
    centres: np.ndarray
    first_region: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        pivots: int,
        depth: int,
        n_regions: int,
        first_region: int,
    ) -> VectorSpace:
        """Pick pivots and fit centroids by spherical k-means. `sample` must be in random order."""
        sample = sample / l2_norms(sample)[:, None]
        centres = sample[: max(n_regions, 1)].copy()
        for _ in range(_CENTROID_ITERATIONS):
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest_pivots(sample, centres, 1)[:, 0], sample)
            norms = l2_norms(sums)[:, None]
            np.divide(sums, norms, out=centres, where=norms > 0)
        return cls(sample[:pivots], min(depth, len(sample)), centres, first_region)

    def nearest_regions(
        self, vectors: np.ndarray, sizes: np.ndarray, min_regions: int, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each vector's `min_regions` nearest regions, adding more until their `sizes` total
        `min_rows`. Return the flattened region ids, nearest first, and the count per vector.
        """
        order = (
            np.argsort(-(vectors @ self.centres.T), axis=1, kind="stable")
            + self.first_region
        )
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        selected = (np.arange(len(self.centres)) < min_regions) | (
            rows_before < min_rows
        )
        return order[selected], selected.sum(axis=1)


@dataclass(frozen=True)
class Segment:
    """Inverted index. Pivot p's postings are `members` and `positions` at `starts[p]:starts[p + 1]`."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, depth: int
    ) -> Segment:
        pivot_ids = nearest_pivots(vectors, pivots, depth).astype(np.uint16).ravel()
        members, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
        starts = lengths_to_offsets(np.bincount(pivot_ids, minlength=len(pivots)))
        return cls(
            ids, vectors, starts, members.astype(np.int32), positions.astype(np.int16)
        )

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from `order` to every member, using posting lists.

        A pivot missing from a ranking gets rank `depth`. Disjoint rankings are then
        depth * (depth + 1) apart, and each shared pivot subtracts 2 * (depth - its larger rank).
        """
        depth = len(order)
        sizes = self.starts[order + 1] - self.starts[order]
        idx = ranges(self.starts[order], sizes)
        rank = np.maximum(
            self.positions[idx], np.repeat(np.arange(depth, dtype=np.int16), sizes)
        )
        return depth * (depth + 1) - 2 * np.bincount(
            self.members[idx], depth - rank, len(self.ids)
        )

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        orders: np.ndarray,
        k: int,
        shortlist: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rerank each query's `shortlist` nearest candidates by footrule distance, and yield the
        top `k` ids, cosine similarities and 1-based shortlist ranks.

        Candidates tied at the cutoff are also reranked, so duplicate vectors are treated equally.
        """
        norms = l2_norms(self.vectors)
        for query_id, vector, order in zip(ids, vectors, orders):
            candidates = np.flatnonzero(self.ids != query_id)
            distance = self.footrule(order)[candidates]
            if len(candidates) > shortlist:
                in_shortlist = (
                    distance <= np.partition(distance, shortlist - 1)[shortlist - 1]
                )
                candidates = candidates[in_shortlist]
                distance = distance[in_shortlist]
            # Compute row-wise, since a matrix product may round identical rows differently.
            dot_products = (self.vectors[candidates] * vector).sum(axis=1)
            cosine = dot_products / (norms[candidates] * l2_norms(vector))
            top_k = np.lexsort((self.ids[candidates], -cosine))[:k]
            ranks = (distance < distance[top_k, None]).sum(axis=1) + 1
            yield self.ids[candidates[top_k]], cosine[top_k], ranks
