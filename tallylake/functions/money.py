"""Sum and compare monetary amounts stored as doubles.

Floating-point sums depend on row order, so a recomputed daily total could differ from the published
one even if no purchase changed. Each amount is therefore split into whole cents and whole microcents
(millionths of a cent). Doubles add integers exactly up to 2**53 (90 trillion currency units),
and unlike decimals they stay on Spark's primitive code path and propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005
_MICROCENTS_PER_CENT = 1e6


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into whole cents and a remainder in whole microcents."""
    unrounded_cents = amount * 100
    cents = F.rint(unrounded_cents)
    return cents, F.nanvl(
        F.rint((unrounded_cents - cents) * _MICROCENTS_PER_CENT), F.lit(0.0)
    )


def combine_amount(cents: Column, microcents: Column) -> Column:
    """Combine cents and microcents into an amount; the inverse of `split_amount`."""
    return (cents + microcents / _MICROCENTS_PER_CENT) / 100


def total(amount: Column | str) -> Column:
    """Sum a group's non-null amounts independently of row order; return null if there are none."""
    cents, microcents = split_amount(
        F.col(amount) if isinstance(amount, str) else amount
    )
    return combine_amount(F.sum(cents), F.sum(microcents))


def total_or_zero(amount: Column | str) -> Column:
    """Aggregate like `total`, but return 0 if there are no non-null amounts."""
    return F.coalesce(total(amount), F.lit(0.0))


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.when(F.abs(amount) < float("inf"), amount)


def amounts_differ(left: Column, right: Column) -> Column:
    """Return whether two amounts differ by more than half a cent; null if either is null."""
    return F.abs(left - right) > HALF_CENT
