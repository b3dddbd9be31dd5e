"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues modulo a period such that any two positions can be shifted into
the set by a common offset smaller than the period. The suffixes at covered positions are ranked first.
After that, no comparison reads more than one period of text, regardless of repeat length, and the suffix
array can be generated one bucket at a time without holding all of it in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PERIOD = 64
_BUCKET_SUFFIXES = 1 << 15
_SAMPLES_PER_BUCKET = 32


def difference_cover(period: int) -> np.ndarray:
    """Return consecutive residues from 0 plus evenly spaced ones, whose differences span half the period."""
    stride = math.isqrt(period // 2) + 1
    return np.union1d(
        np.arange(stride),
        np.arange(2 * stride - 1, period // 2 + stride, stride) % period,
    )


class SuffixSorter:
    """Sorts selected suffixes of a single text."""

    def __init__(self, text: bytes, period: int = _PERIOD) -> None:
        self._size, self._period = len(text), period
        self._bytes = np.frombuffer(text + bytes(3 * period + 8), np.uint8)
        self._cover = difference_cover(period)
        residues = np.arange(period)
        in_cover = np.isin((residues[:, None] + residues) % period, self._cover)
        self._distance = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self._slot = np.searchsorted(self._cover, residues)
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, size: int = _BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of the given positions in consecutive buckets of about `size` suffixes.

        Each bucket is paired with a mask of the suffixes whose first period of text equals that of the
        previous suffix. Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefix_keys = self._heads(suffixes)
        sample = np.sort(prefix_keys[:: max(1, size // _SAMPLES_PER_BUCKET)])
        splitters = np.unique(sample[:: min(size, _SAMPLES_PER_BUCKET)])
        bucket_ids = np.searchsorted(splitters, prefix_keys, side="right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket = suffixes[bucket_ids == bucket_id]
            order, tied = self._sort_by_period(bucket)
            yield self._break_ties(bucket[order], tied), tied

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask over the text marking each start whose `length`-byte substring also occurs at another start.

        Equal substrings are adjacent in the suffix array, so only adjacent entries are compared.
        """
        is_repeated = np.zeros(self._size, bool)
        for order, tied in self.buckets(starts):
            candidates = (
                np.flatnonzero(tied)
                if length >= self._period
                else np.arange(1, len(order))
            )
            for batch in np.array_split(
                candidates, len(candidates) // _BUCKET_SUFFIXES + 1
            ):
                matches = batch[
                    self._prefixes(order[batch], length)
                    == self._prefixes(order[batch - 1], length)
                ]
                is_repeated[order[matches]] = is_repeated[order[matches - 1]] = True
        return is_repeated

    def _prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        return sliding_window_view(self._bytes, length).view(f"S{length}")[positions, 0]

    def _heads(self, positions: np.ndarray) -> np.ndarray:
        return self._prefixes(positions, 8).view(">u8").astype(np.uint64)

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and tie mask of the suffixes, comparing only their first period.

        Presorting on the first eight bytes as integers gives the slower string sort nearly sorted input.
        """
        coarse_order = np.argsort(self._heads(positions))
        prefixes = self._prefixes(positions[coarse_order], self._period)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        return coarse_order[order], np.append(False, prefixes[1:] == prefixes[:-1])

    def _rank_sample(self) -> np.ndarray:
        """Rank the difference cover suffixes by their first period, then resolve ties by prefix doubling."""
        period_starts = np.arange(self._size // self._period + 2) * self._period
        positions = (period_starts[:, None] + self._cover).ravel()
        order, tied = self._sort_by_period(positions)
        ranks = np.empty(len(order), np.int64)
        indices = np.arange(len(order))
        ranks[order] = np.maximum.accumulate(np.where(tied, 0, indices))

        step = len(self._cover)
        while tied.any():
            unresolved = tied | np.append(tied[1:], False)
            order = order[unresolved]
            indices = indices[unresolved]
            # Past the end of the text, a later suffix is shorter and therefore sorts first.
            next_ranks = np.where(
                order + step < len(ranks),
                ranks.take(order + step, mode="clip"),
                -1 - order,
            )
            keys = ranks[order] * 2 * len(ranks) + next_ranks
            key_order = np.argsort(keys)
            order = order[key_order]
            tied = np.append(False, np.diff(keys[key_order]) == 0)
            ranks[order] = np.maximum.accumulate(np.where(tied, 0, indices))
            step *= 2
        return ranks

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // self._period * len(self._cover)
            + self._slot[positions % self._period]
        ]

    def _break_ties(self, order: np.ndarray, tied: np.ndarray) -> np.ndarray:
        """Quicksort all groups of tied suffixes at once. Each comparison takes two sample rank lookups."""
        indices = np.arange(len(order))
        rng = np.random.default_rng(0)
        while tied.any():
            unresolved = tied | np.append(tied[1:], False)
            indices = indices[unresolved]
            tied = tied[unresolved]
            suffixes = order[indices]
            group_starts = np.flatnonzero(~tied)
            group_ids = np.cumsum(~tied) - 1
            pivots = suffixes[
                rng.integers(group_starts, np.append(group_starts[1:], len(indices)))
            ][group_ids]
            offsets = self._distance[suffixes % self._period, pivots % self._period]
            keys = 3 * group_ids + np.sign(
                self._rank(suffixes + offsets) - self._rank(pivots + offsets)
            )
            key_order = np.argsort(keys, kind="stable")
            order[indices], tied = suffixes[key_order], np.append(
                False, np.diff(keys[key_order]) == 0
            )
        return order
