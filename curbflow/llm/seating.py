"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through its table counts. Conditioned on all other dishes, c
customers occupy t tables with probability proportional to

    S(c, t) * base**t * opening * (opening + discount) * ... * (opening + (t - 1) * discount)

where S sums over all seating arrangements (a generalized Stirling number), `base` is the dish's
probability in the parent, and `opening` is the restaurant's new-table weight (Teh, 2006).
Sampling is exact for any number of customers.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from curbflow.llm.arrays import iter_group_indices
from curbflow.llm.stirling import log_gamma, log_stirling

# Up to this many customers, sequential sampling is faster than rejection sampling.
_SMALL_CUSTOMER_COUNT = 128
_MAX_ENUMERATION_CELLS = 2**22
_BISECTION_STEPS = 32


class _Dishes(NamedTuple):
    customers: np.ndarray
    opening: np.ndarray
    base: np.ndarray
    discount: float

    def at(self, idx: np.ndarray) -> _Dishes:
        return _Dishes(*(values[idx] for values in self[:-1]), self.discount)

    def log_weight(self, tables: np.ndarray) -> np.ndarray:
        log_new_table_term = log_gamma(self.opening / self.discount + tables)
        log_seatings = log_stirling(self.discount, self.customers, tables)
        return (
            log_seatings
            + log_new_table_term
            + tables * np.log(self.base * self.discount)
        )


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    base_probs: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw one Gibbs sample of the table count for each dish."""
    dishes = _Dishes(customers, new_table_weight, base_probs, discount)
    tables = np.ones(len(customers), np.int64)
    use_rejection = (customers > _SMALL_CUSTOMER_COUNT) & (
        new_table_weight >= min_log_concave_opening(discount)
    )
    tables[use_rejection] = _sample_by_rejection(dishes.at(use_rejection), rng)
    small_idx = np.flatnonzero((customers > 1) & (customers <= _SMALL_CUSTOMER_COUNT))
    small_idx = small_idx[
        np.argsort(-customers[small_idx].astype(np.int16), kind="stable")
    ]
    tables[small_idx] = _sample_sequentially(dishes.at(small_idx), rng)
    fallback_idx = np.flatnonzero((customers > _SMALL_CUSTOMER_COUNT) & ~use_rejection)
    for count, idx in iter_group_indices(customers[fallback_idx]):
        for chunk in np.array_split(
            fallback_idx[idx],
            min(len(idx), 1 + count * len(idx) // _MAX_ENUMERATION_CELLS),
        ):
            tables[chunk] = _sample_by_enumeration(count, dishes.at(chunk), rng)
    return tables


def min_log_concave_opening(discount: float) -> float:
    """Return a new-table weight at or above which the table count distribution is log-concave.

    The bound was found numerically and includes a safety margin. None exists for discounts near 1.
    """
    if discount > 0.9:
        return np.inf
    return 0.0 if discount <= 0.75 else 0.25 / (1 - discount) ** 2


def _sample_sequentially(dishes: _Dishes, rng: np.random.Generator) -> np.ndarray:
    """Sample table counts for dishes sorted by descending customer count.

    The odds of more than t tables, given at least t, are computed from the odds for t + 1. Odds
    that overflow are treated as probability 1.
    """
    customers, new_table_weight, base_probs, discount = dishes
    num_exceeding = np.searchsorted(-customers, -np.arange(customers.max(initial=0)))
    odds = np.zeros(len(customers))
    continue_probs = []
    with np.errstate(over="ignore", divide="ignore"):
        for count in reversed(range(1, len(num_exceeding))):
            active = slice(num_exceeding[count])
            ratio = _stirling_ratios(discount)[count].take(customers[active])
            odds[active] = (
                ratio
                * (new_table_weight[active] + discount * count)
                * base_probs[active]
                * (1 + odds[active])
            )
            continue_probs.append(1 / (1 + 1 / odds[active]))
    tables = np.ones(len(customers), np.int64)
    survival_probs = np.ones(len(customers))
    uniform_draws = rng.random(len(customers))
    for probs in reversed(continue_probs):
        active = slice(len(probs))
        survival_probs[active] *= probs
        tables[active] += uniform_draws[active] < survival_probs[active]
    return tables


@cache
def _stirling_ratios(discount: float) -> np.ndarray:
    """Return a lookup table with S(c, t + 1) / S(c, t) at row t, column c."""
    ratios, (t, c) = np.zeros(
        (_SMALL_CUSTOMER_COUNT, _SMALL_CUSTOMER_COUNT + 1)
    ), np.add(np.triu_indices(_SMALL_CUSTOMER_COUNT, 1), 1)
    ratios[t, c] = np.exp(
        log_stirling(discount, c, t + 1) - log_stirling(discount, c, t)
    )
    return ratios


def _sample_by_enumeration(
    num_customers: int, dishes: _Dishes, rng: np.random.Generator
) -> np.ndarray:
    """Sample from the full CDF for dishes with `num_customers` each. Slow, but valid for any prior."""
    existing_tables = np.arange(num_customers)
    log_factors = np.log(
        (dishes.opening + dishes.discount * existing_tables[:, None]) * dishes.base
    )
    log_seatings = log_stirling(
        dishes.discount, np.full(num_customers, num_customers), existing_tables + 1
    )
    log_weights = log_seatings[:, None] + log_factors.cumsum(axis=0)
    cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cum_weights < rng.random(len(dishes.base)) * cum_weights[-1]).sum(
        axis=0
    )


def _sample_by_rejection(dishes: _Dishes, rng: np.random.Generator) -> np.ndarray:
    """Draw table counts from a log-concave distribution by rejection sampling.

    Tangents bound the log weights from above, so one on each side of the mode gives two geometric
    proposal distributions (Devroye, 1987). The acceptance rate is about 75%.
    """
    mean, variance = _saddle_point_moments(*dishes)
    center = np.clip(mean, 1, dishes.customers - 1).astype(np.int64)
    envelopes = [
        _tangent_envelope(dishes, center, np.sqrt(variance), direction)
        for direction in (-1, 1)
    ]
    intercept, slope, length = (np.stack(pair) for pair in zip(*envelopes))
    log_mass = intercept + np.log(np.expm1(slope * length) / np.expm1(slope))
    right_prob = np.exp(log_mass[1] - np.logaddexp(*log_mass))

    tables = np.empty(len(center), np.int64)
    pending = np.arange(len(center))
    while len(pending):
        side = (rng.random(len(pending)) < right_prob[pending]).astype(np.int64)
        rate = slope[side, pending]
        support_size = length[side, pending]
        steps = (
            np.log1p(rng.random(len(pending)) * np.expm1(rate * support_size)) / rate
        )
        steps = np.minimum(steps.astype(np.int64), support_size - 1)
        tables[pending] = np.where(
            side, center[pending] + 1 + steps, center[pending] - steps
        )
        log_ratio = (
            intercept[side, pending]
            + rate * steps
            - dishes.at(pending).log_weight(tables[pending])
        )
        pending = pending[rng.standard_exponential(len(pending)) < log_ratio]
    return tables


def _tangent_envelope(
    dishes: _Dishes, center: np.ndarray, distance: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tangent envelope over the table counts up to `center`, or over those above it.

    Returns its intercept at the inner end, its outward slope and its support size. The point of
    tangency is about `distance` steps from the center.
    """
    start, length = (
        (center + 1, dishes.customers - center) if direction > 0 else (center, center)
    )
    intercept = np.empty(len(center))
    slope = np.empty(len(center))
    distance = distance.astype(np.int64) + 1
    pending = np.arange(len(center))
    while len(pending):
        offset = np.minimum(distance[pending], length[pending] - 1)
        inner, outer = (
            dishes.at(pending).log_weight(start[pending] + direction * n)
            for n in (offset - 1, offset)
        )
        slope[pending] = np.where(outer == inner, -1e-300, outer - inner)
        intercept[pending] = outer - slope[pending] * offset
        # A nearly flat tangent lowers the acceptance rate, so move it further from the center.
        pending = pending[
            (slope[pending] * offset > -0.5) & (offset < length[pending] - 1)
        ]
        distance[pending] *= 2
    return intercept, slope, length


def _saddle_point_moments(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    base_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count, used to position the tangents.

    Table sizes are independent apart from the constraint on their sum. An exponential tilt of
    (1 - slack) per customer is chosen so that the expected sum matches the observed one. The table
    count conditioned on that sum is then approximately normal.
    """
    low = np.full(len(customers), -300.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        slack, tilt = np.exp(mid), -np.expm1(mid)
        customers_per_weight = tilt * np.exp((discount - 1) * mid)
        tables = customers * -np.expm1(discount * mid) / discount / customers_per_weight
        overshoots = (
            new_table_weight + discount * tables
        ) * base_probs * customers_per_weight > customers
        low = np.where(overshoots, mid, low)
        high = np.where(overshoots, high, mid)
    variance = np.maximum(
        tables - customers * slack / (slack + tilt * (1 - discount)), 0
    )
    # Correct the mean for small counts, where the number of tables after the first is Poisson.
    return tables + variance / tables, variance
