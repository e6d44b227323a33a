"""Bit-packed counters of row outcomes under every ordering of a set of filters.

A row's outcome at any step of any ordering is determined by its bitmask of failed filters. Each
mask maps to a wide integer with one field per step and outcome, so a single integer multiply and
add updates the counters of every step for all rows with that mask.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations

import numpy as np

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")

_FIELD_TYPES = tuple(map(np.dtype, ("<u1", "<u2", "<u4", "<i8")))


class PackedCounters:
    """Outcome counters. Each row of `orders` permutes the filter indices; mask bit n is filter n."""

    def __init__(self, filters: int):
        self.orders = np.array(list(permutations(range(filters))))
        self._own = 1 << self.orders
        self._earlier = np.cumsum(self._own, axis=1) - self._own
        self.packed = cache(self._packed)

    def totals(
        self, masks: Sequence[int], counts: Sequence[int]
    ) -> dict[str, np.ndarray]:
        """Return each outcome's totals by ordering, then step, given the row count of each mask."""
        dtype = self.field_type(sum(counts))
        total = sum(
            count * self.packed(mask, dtype) for mask, count in zip(masks, counts)
        )
        n_bytes = len(OUTCOMES) * self.orders.size * dtype.itemsize
        fields = np.frombuffer(total.to_bytes(n_bytes, "little"), dtype).astype(
            np.int64
        )
        return dict(zip(OUTCOMES, fields.reshape(len(OUTCOMES), -1)))

    def field_type(self, n_rows: int) -> np.dtype:
        """Return the narrowest dtype that can't overflow. Each row adds at most 1 per ordering."""
        for dtype in _FIELD_TYPES:
            if n_rows * len(self.orders) <= np.iinfo(dtype).max:
                return dtype
        raise OverflowError(f"The sums over {n_rows} rows don't fit a 64-bit column.")

    def _packed(self, mask: int, dtype: np.dtype) -> int:
        fails = mask & self._own > 0
        reaches_step = mask & self._earlier == 0
        removed = fails & reaches_step
        removals_per_filter = np.bincount(
            self.orders[removed], minlength=self.orders.shape[1]
        )
        outcomes = {
            "kept": reaches_step & ~fails,
            "removed": removed,
            "redundant": fails & ~reaches_step,
            "unique_fails": self._own == mask,
            "shapley": removals_per_filter[self.orders],
        }
        fields = np.array([outcomes[name] for name in OUTCOMES], dtype)
        return int.from_bytes(fields.tobytes(), "little")
