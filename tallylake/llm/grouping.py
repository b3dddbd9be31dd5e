"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Genes are
whole bins rather than items, so a well-filled bin is inherited intact.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 8
_MAX_EMPTIED_BINS = 4


@dataclass(frozen=True)
class Island:
    """A bin packing instance and the random number generator for one population."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: Iterable[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve a population from `packings` and return the `size` fittest, best first.

        An undersized population is seeded by best fit: first with best-fit decreasing, so the result is
        never worse than that baseline, then with randomly perturbed orders. Stops early at a proven optimum.
        """
        population = self._fittest(list(packings) or [self._seed(noise=0)], size)
        if not self.is_optimal(population[0]):
            seeds = [
                self._seed(self.random.uniform(0.02, 0.6))
                for _ in range(size - len(population))
            ]
            population = self._fittest([*population, *seeds], size)
        for _ in range(generations):
            if self.is_optimal(population[0]):
                break
            donor_indices = self.random.integers(len(population), size=len(population))
            children = [
                self.cross(recipient, population[i])
                for recipient, i in zip(population, donor_indices, strict=True)
            ]
            population = self._fittest([*population, *children], size)
        return population

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins into the recipient.

        Recipient bins that would duplicate an injected item are emptied, as are a few underfilled bins
        as a mutation step. The displaced items are reinserted by best fit.
        """
        loads = self._loads(donor)
        well_filled_bins = self.random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, well_filled_bins[: self.random.integers(_MAX_INJECTED_BINS) + 1]
        )

        free_space = self.capacity - self._loads(recipient)
        emptied_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            : self.random.integers(_MAX_EMPTIED_BINS + 1)
        ]
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], emptied_bins)),
            _UNPLACED,
            recipient,
        )
        child[is_injected] = donor[is_injected] + len(free_space)
        return self._best_fit(child, noise=self.random.choice([0, 0.1, 0.3]))

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then free space concentrated in fewer of them."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count meets the lower bound set by total length or by items over half the capacity."""
        lower_bound = max(
            -(-int(self.lengths.sum()) // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return bool(packing.max() < lower_bound)

    def _seed(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self.lengths), _UNPLACED), noise)

    def _fittest(self, packings: list[np.ndarray], size: int) -> list[np.ndarray]:
        by_cost = {self.cost(packing): packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, in roughly decreasing order of length, to the fullest bin that fits it."""
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[
            np.argsort(
                -self.lengths[items] * self.random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]
        loads = self._loads(packing)
        partly_filled = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip(
                (self.capacity - loads[partly_filled]).tolist(),
                partly_filled.tolist(),
                strict=True,
            )
        )
        for item, length in zip(
            items.tolist(), self.lengths[items].tolist(), strict=True
        ):
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, len(loads) + item)
            )
            packing[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
