"""Quantiles of the beta distribution, as column expressions."""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftright,
    struct,
    when,
)

from curbflow.llm.expressions import let

_MAX_STEPS, _LAST_STEP = 60, 1e-9
_FRACTION_TERMS = 240
_SHIFT = 8


def beta_quantile(prob: float, alpha: Column, beta: Column) -> Column:
    """Return the `prob` quantile of Beta(alpha, beta). Both shape parameters must be positive.

    Applies Newton's method to the log CDF as a function of the log odds. That function is
    concave, so the iteration converges from any starting point.
    """

    def solve(log_norm: Column) -> Column:
        def iterate(state: Column, _: Column) -> Column:
            logit = state["at"]
            next_state = let(
                _newton_step(logit, prob, alpha, beta, log_norm),
                lambda x: _newton_state(logit + x, x),
            )
            return when(F.abs(state["step"]) < _LAST_STEP, state).otherwise(next_state)

        initial = _newton_state(log(alpha / beta), lit(1.0))
        log_odds = aggregate(sequence(lit(1), lit(_MAX_STEPS)), initial, iterate)["at"]
        return 1 / (1 + exp(-log_odds))

    return let(_log_gamma(alpha) + _log_gamma(beta) - _log_gamma(alpha + beta), solve)


def _newton_state(logit: Column, step: Column) -> Column:
    return struct(logit.alias("at"), step.alias("step"))


def _newton_step(
    logit: Column, prob: float, a: Column, b: Column, log_norm: Column
) -> Column:
    log_x, log_1mx = (
        least(z, lit(0.0)) - log1p(exp(-F.abs(logit))) for z in (logit, -logit)
    )
    log_density = a * log_x + b * log_1mx - log_norm
    log_lower_tail = log_density - log(a * _continued_fraction(exp(log_x), a, b))
    upper_tail = exp(log_density) / (b * _continued_fraction(exp(log_1mx), b, a))
    # The continued fraction converges quickly only below the mean; above it, use the upper tail.
    log_cdf = when(logit < log((a + 1) / (b + 1)), log_lower_tail).otherwise(
        log(greatest(1 - upper_tail, lit(1e-12)))
    )
    return let(log_cdf, lambda x: (math.log(prob) - x) * exp(x - log_density))


def _continued_fraction(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the incomplete beta continued fraction (Abramowitz and Stegun, 26.5.8)."""

    def apply_term(acc: Column, term: Column) -> Column:
        m = shiftright(term, 1)
        factor = when(term % 2 == 0, m * (b - m)).otherwise(-(a + m) * (a + b + m))
        updated = 1 + factor * x / ((a + (term - 1)) * (a + term) * acc)
        return when(acc == 0, math.inf).otherwise(updated)

    return aggregate(sequence(lit(_FRACTION_TERMS), lit(1)), lit(1.0), apply_term)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting `x` for accuracy to 11 places."""
    z = x + _SHIFT
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z**2) / z**2) / z**2) / z
    shift_correction = log(reduce(mul, (x + offset for offset in range(_SHIFT))))
    return (z - 0.5) * log(z) - z + math.log(math.tau) / 2 + series - shift_correction
