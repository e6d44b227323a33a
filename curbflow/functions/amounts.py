"""Order-independent sums and means of prices, distances and durations.

Results match decimal arithmetic with a scale of six: 10.0 and 10.15 average to 10.08. Summing
high-precision decimals is slow in Spark, so each value is split into three integer components that
primitive types add exactly. Only totals too large to represent exactly as a double are recombined
as decimals. Above 10^21, totals fall back to double precision, so an extreme value cannot overflow
or fail a job. Nulls, NaN and infinities are always ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    signum,
    struct,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

MILLION = 1_000_000.0
_MILLIONTHS_PER_CENT = 10_000.0
_LARGE_THRESHOLD = 1e9
_PARTS = ("millions", "units", "fraction")

# Moves exact ties just past the midpoint, since `rint` alone rounds half to even.
_TIE_BREAK_FACTOR = 1.0 + 2.0**-51


def _round_half_away(value: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * _TIE_BREAK_FACTOR) + 0.0


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def millionths(name: str) -> Column:
    """Scale a column to a whole number of millionths, or null if it is not finite."""
    return _round_half_away(finite(col(name) * MILLION))


def _small_part(value: Column) -> Column:
    """Convert a value to millionths, keeping only the remainder modulo one million if it is large."""
    # Scaling a large double loses its least significant digits, so cast to decimal first.
    remainder = value.try_cast("decimal(32, 6)") % 10**6 * 10**6
    return when(
        F.abs(value) < _LARGE_THRESHOLD, _round_half_away(value * MILLION).cast("long")
    ).when(is_finite(value), coalesce(remainder.cast("long"), lit(0)))


@dataclass(frozen=True)
class Amount:
    """A fixed-point value split into `millions`, `units` and millionths. Null `units` means missing."""

    millions: Column
    units: Column
    fraction: Column

    @classmethod
    def of(cls, value: Column | str) -> Amount:
        value = col(value) if isinstance(value, str) else value
        return cls._around(value, _small_part(value))

    @classmethod
    def _around(cls, value: Column, small_part: Column) -> Amount:
        millions = when(
            F.abs(value) >= _LARGE_THRESHOLD,
            rint((value - small_part / MILLION) / MILLION),
        )
        return cls(
            millions, call_function("div", small_part, lit(10**6)), small_part % 10**6
        )

    @classmethod
    def in_columns(cls, name: str) -> Amount:
        """Read an amount from the three columns produced by `sum_columns`."""
        return cls(*(col(f"{name}_{part}") for part in _PARTS))

    @classmethod
    def stored(cls, name: str) -> Amount:
        """Read an amount from a struct column produced by `as_column`."""
        return cls(*(col(name)[part] for part in _PARTS))

    def as_column(self, name: str) -> Column:
        return struct(*(value.alias(part) for part, value in vars(self).items())).alias(
            name
        )

    @property
    def parts(self) -> tuple[Column, ...]:
        return tuple(vars(self).values())

    def __neg__(self) -> Amount:
        return Amount(*(-part for part in self.parts))

    def __mul__(self, factor: Column) -> Amount:
        return Amount(*(part * factor for part in self.parts))

    def sum(self, window: WindowSpec | None = None) -> Amount:
        """Sum as an aggregate, or over `window` if given. Sums can be re-aggregated exactly."""
        sums = map(F.sum, self.parts)
        return Amount(
            *(total if window is None else total.over(window) for total in sums)
        )

    def number(self, default: float | None = 0.0) -> Column:
        """Return the nearest double, or `default` if there were no values."""
        value = self._worked_out(self._millionths() / MILLION, self._decimal(), lit(1))
        return value if default is None else coalesce(value, lit(default))

    def millionths(self) -> Column:
        """Return the amount in millionths as the nearest double, or null if there were no values."""
        return self._worked_out(
            self._millionths(), self._decimal() * 10**6, lit(1 / MILLION)
        )

    def rounded(self, count: Column | int = 1) -> Column:
        """Divide by `count` and round half away from zero to two decimals; null if no values."""
        count = lit(count)
        cents = _round_half_away(
            try_divide(self._millionths(), count * _MILLIONTHS_PER_CENT)
        )
        exact = self._decimal()
        biased_abs = F.abs(exact) + count * Decimal("0.005")
        quotient = (biased_abs - biased_abs % (count * Decimal("0.01"))) / count
        return self._worked_out(
            cents / 100, signum(exact) * quotient.cast("double") + 0.0, count
        )

    def _millionths(self) -> Column:
        return self.units * MILLION + self.fraction

    def _decimal(self) -> Column:
        millions = coalesce(self.millions, lit(0.0)).cast("decimal(19, 0)")
        return millions * 10**6 + self.units + self.fraction * Decimal("0.000001")

    def _worked_out(
        self, if_small: Column, if_large: Column, divisor: Column
    ) -> Column:
        is_small = self.millions.isNull() & (
            F.abs(self.units) + F.abs(self.fraction) / MILLION < 5e8
        )
        return (
            when(is_small, if_small)
            .when(F.abs(self.millions) >= 1e19, self.millions / divisor * MILLION)
            .otherwise(if_large.cast("double"))
        )


def total(value: Column | str) -> Column:
    """Aggregate function: return the unrounded sum, or 0 if there are no values."""
    return Amount.of(value).sum().number()


def sum_or_null(name: str) -> Column:
    """Aggregate function: return the unrounded sum, or null if there are no values."""
    return Amount.of(name).sum().number(default=None)


def with_small_parts(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the `<name>_small` helper columns required by `sum_columns`."""
    return df.withColumns({f"{name}_small": _small_part(col(name)) for name in names})


def sum_columns(name: str) -> list[Column]:
    """Return aggregates that sum each component of a column, to be read by `Amount.in_columns`.

    This keeps splitting, summing and recombining as three small steps. A single expression would
    repeat its subexpressions dozens of times, and a stream would replan them for every micro-batch.
    """
    sums = Amount._around(col(name), col(f"{name}_small")).sum()
    return [value.alias(f"{name}_{part}") for part, value in zip(_PARTS, sums.parts)]


# Cached because building these expressions takes a few hundred JVM calls.
@cache
def rounded_total(name: str) -> Column:
    """Aggregate function: return the sum rounded to two decimals, or null if there are no values."""
    return Amount.of(name).sum().rounded()


@cache
def rounded_mean(name: str) -> Column:
    """Aggregate function: return the mean rounded to two decimals, or null if there are no values."""
    return Amount.of(name).sum().rounded(F.count(finite(name)))
