"""Generalised Stirling numbers for arbitrarily large arguments. S(c, t) is the total weight of all
Chinese restaurant process arrangements of c customers at t tables, where each customer either opens
a new table or joins an existing one with weight (seated - t * discount).

Small arguments use that recurrence. Larger ones are evaluated as power series coefficients,

    S(c, t) = c! / (t! d**t) * 1 / (2 pi i) * integral of (1 - w**d)**t / (1 - w)**(c + 1) dw

along any contour that crosses the real axis upward between 0 and 1. On a hyperbola through the
saddle point, the trapezoid rule converges geometrically (Weideman and Trefethen, 2007), so a few
dozen nodes match the recurrence to eight digits, or six at a discount of 0.99.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

_MAX_TABULATED = 1024
_BISECTION_STEPS = 24
_QUADRATURE_STEP = 0.09
_QUADRATURE_NODES = (np.arange(64) + 0.5) * _QUADRATURE_STEP
_BATCH_SIZE = 2048

log_gamma = np.vectorize(math.lgamma, otypes=[float])


def log_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Return log S(c, t) for pairs with 1 <= t <= c."""
    log_values = np.zeros(len(customers))
    is_small = customers <= _MAX_TABULATED
    log_values[is_small] = _log_stirling_by_recurrence(discount)[
        customers[is_small], tables[is_small]
    ]
    if (needs_integral := ~is_small & (tables < customers)).any():
        pairs, inverse = np.unique(
            customers[needs_integral] + 1j * tables[needs_integral], return_inverse=True
        )
        batches = np.array_split(pairs, len(pairs) // _BATCH_SIZE + 1)
        results = [
            _log_stirling_by_integral(discount, batch.real, batch.imag)
            for batch in batches
        ]
        log_values[needs_integral] = np.concatenate(results)[inverse]
    return log_values


@cache
def _log_stirling_by_recurrence(discount: float) -> np.ndarray:
    log_values = np.full((_MAX_TABULATED + 1, _MAX_TABULATED + 1), -np.inf)
    log_values[0, 0] = 0
    for customers in range(_MAX_TABULATED):
        tables = np.arange(1, customers + 1)
        log_values[customers + 1, 1:] = log_values[customers, :-1]
        log_join_weight = log_values[customers, tables] + np.log(
            customers - tables * discount
        )
        log_values[customers + 1, tables] = np.logaddexp(
            log_values[customers + 1, tables], log_join_weight
        )
    return log_values


def _log_stirling_by_integral(d: float, c: np.ndarray, t: np.ndarray) -> np.ndarray:
    saddle, scale, angle = (value[:, None] for value in _hyperbolic_contour(d, c, t))
    w = saddle + scale * (np.sin(angle) + np.sin(1j * _QUADRATURE_NODES - angle))
    log_numerator = t[:, None] * _log_one_minus(w**d)
    log_kernel = -(c[:, None] + 1) * _log_one_minus(w)
    log_peak = (log_numerator + log_kernel).real[:, :1]
    integrand = np.exp(log_numerator + log_kernel - log_peak)
    # With few tables the numerator is close to 1. Subtract that term: it integrates to 0 and would
    # otherwise cause catastrophic cancellation.
    is_near_one = log_numerator[:, 0].real > -0.1
    integrand[is_near_one] -= np.exp(log_kernel[is_near_one] - log_peak[is_near_one])
    integral = (
        (integrand * scale * np.cos(1j * _QUADRATURE_NODES - angle)).real.sum(axis=1)
        * _QUADRATURE_STEP
        / np.pi
    )
    return (
        log_peak[:, 0]
        + np.log(integral)
        + log_gamma(c + 1)
        - log_gamma(t + 1)
        - t * math.log(d)
    )


def _log_one_minus(z: np.ndarray) -> np.ndarray:
    """Return log(1 - z), avoiding NumPy's loss of precision for small complex z."""
    x, y = z.real, z.imag
    log_modulus = np.log1p(np.maximum(x * (x - 2) + y * y, -0.9)) / 2
    return np.where(x < 0.5, log_modulus, np.log(np.hypot(1 - x, y))) - 1j * np.arctan2(
        y, 1 - x
    )


def _hyperbolic_contour(
    d: float, c: np.ndarray, t: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the contour's real-axis crossing, its width there, and its leftward bend angle.

    These are derived from the integrand divided by w, which keeps the saddle point away from the
    branch point at 0.
    """
    low = np.full(len(c), -50.0)
    high = np.full(len(c), 35.0)
    for _ in range(_BISECTION_STEPS):
        logit = (low + high) / 2
        odds = np.exp(logit)
        log_w = -np.logaddexp(0, -logit)
        ratio = 1 / np.expm1(-d * log_w)
        is_past_saddle = (c + 1) * odds > t * d * ratio + 1
        low = np.where(is_past_saddle, low, logit)
        high = np.where(is_past_saddle, logit, high)
    # Second and third derivatives of log(integrand / w), scaled by w**2 and w**3.
    numerator_term = t * d * ratio
    rate = d * (1 + ratio)
    second_deriv = (c + 1) * odds**2 + 1 - numerator_term * (rate - 1)
    third_deriv = (
        2 * (c + 1) * odds**3
        - 2
        - numerator_term * ((rate - 1) * (rate - 2) + d * ratio * rate)
    )
    angle = np.pi / 8 * np.clip(-third_deriv / second_deriv**1.5, -1, 1)
    return np.exp(log_w), np.exp(log_w) / np.sqrt(second_deriv), angle
