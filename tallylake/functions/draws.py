"""Deterministic pseudorandom column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values that depend only on a seed, a row's key and a salt.

    Values come from hashes rather than `rand()`, so they are stable across task retries, repartitioning
    and tables with the same key. Different salts produce independent values.
    """

    seed: int
    key: Sequence[str]

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        return F.shiftrightunsigned(self._hash(salt), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(
        self, salt: str, min_value: Column | int, max_value: Column | int
    ) -> Column:
        """Return an integer between `min_value` and `max_value`, inclusive."""
        return (
            F.pmod(self._hash(salt), F.lit(max_value - min_value + 1)) + min_value
        ).cast("int")

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def weighted(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a label with probability proportional to its weight."""
        if not weights or min(weights.values()) < 0 or max(weights.values()) == 0:
            raise ValueError("weights must not be negative, and one must be positive")
        cumulative_weights = list(accumulate(weights.values()))
        sample = self.uniform(salt)
        conditions = [
            sample < upper_bound / cumulative_weights[-1]
            for upper_bound in cumulative_weights
        ]
        return F.coalesce(*map(F.when, conditions, weights))

    def _hash(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), *self.key)
