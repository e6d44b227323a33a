"""A hierarchical index over 64-bit fingerprints in Gray order, built and searched within a task.

Adjacent fingerprints in Gray order differ in few bits, so a run of them has many bits in common.
Each internal node stores the bits common to its run as a mask and a pattern. If two nodes' patterns
already differ in too many bits, all pairs of their descendants are pruned (Tang et al., EDBT 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from curbflow.llm.arrays import positions_in_runs, run_starts

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class _Level:
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per bucket. Fingerprints must be sorted by bucket, then Gray rank."""

    def __init__(self, fingerprints: np.ndarray, bucket_sizes: np.ndarray):
        self._levels = [_Level(~np.zeros_like(fingerprints), fingerprints)]
        while bucket_sizes.max(initial=1) > 1:
            children = self._levels[-1]
            starts = np.flatnonzero(positions_in_runs(bucket_sizes) % _FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(children.pattern & children.mask, starts)
            zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, starts)
            self._levels.append(
                _Level(ones | zeros, ones, np.append(starts, len(children.mask)))
            )
            bucket_sizes = -(-bucket_sizes // _FAN_OUT)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket index pairs within the given Hamming distance."""
        roots = np.arange(len(self._levels[-1].mask))
        stack = [(len(self._levels) - 1, roots, roots, np.zeros(len(roots), np.uint8))]
        while stack:
            height, *pairs = stack.pop()
            if len(pairs[0]) > _PAIR_BATCH_SIZE:
                stack.append((height, *(array[_PAIR_BATCH_SIZE:] for array in pairs)))
            left, right, distance = (array[:_PAIR_BATCH_SIZE] for array in pairs)
            if height == 0:
                yield left[left != right], right[left != right]
                continue
            left, right, distance = self._descend(height, left, right, distance)
            is_close = distance <= max_distance
            if is_close.any():
                stack.append(
                    (height - 1, left[is_close], right[is_close], distance[is_close])
                )

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, distance: np.ndarray
    ):
        """Expand node pairs into child pairs, adding the distance over bits not yet compared."""
        level = self._levels[height]
        children = self._levels[height - 1]
        starts = level.first_child
        offsets = np.arange(_FAN_OUT)
        lefts = starts[left, None, None] + offsets[:, None]
        rights = starts[right, None, None] + offsets
        exists = (lefts < starts[left + 1, None, None]) & (
            rights < starts[right + 1, None, None]
        )
        pair_idx, left_offset, right_offset = np.nonzero(exists & (lefts <= rights))
        compared_mask = (level.mask[left] & level.mask[right])[pair_idx]
        left = starts[left][pair_idx] + left_offset
        right = starts[right][pair_idx] + right_offset
        new_mask = children.mask[left] & children.mask[right] & ~compared_mask
        diff_bits = (children.pattern[left] ^ children.pattern[right]) & new_mask
        return left, right, distance[pair_idx] + np.bitwise_count(diff_bits)


def spanning_links(
    fingerprints: np.ndarray, buckets: list[np.ndarray], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same components as the graph of all close pairs."""
    sizes = np.diff(run_starts(*buckets), append=len(fingerprints))
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    parent = np.arange(len(fingerprints))
    index = GrayIndex(fingerprints.view(np.uint64), sizes[sizes > 1])
    for left, right in index.close_pairs(max_distance):
        while len(left):
            left = _find_roots(parent, left)
            right = _find_roots(parent, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return fingerprints[non_roots], fingerprints[_find_roots(parent, non_roots)]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's union-find root, compressing paths in place."""
    while not np.array_equal(
        ancestors := parent[nodes], next_ancestors := parent[ancestors]
    ):
        parent[nodes] = next_ancestors
    return ancestors
