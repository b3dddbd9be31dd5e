"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallylake.llm.batches import TokenizedTexts, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with locality-sensitive hashing (LSH).

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.
    Sketches have `coordinates` values, banded so that a pair exactly at the threshold shares no band with
    probability at most `miss_probability`. This false negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 256
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self.banding()

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, using the widest (most selective) bands that satisfy `miss_probability`."""
        if self.threshold == 1:
            return 1, self.coordinates
        for width in range(self.coordinates, 0, -1):
            log_miss = math.log1p(-(self.threshold**width))
            if self.coordinates // width * log_miss <= math.log(self.miss_probability):
                return math.ceil(math.log(self.miss_probability) / log_miss), width
        raise ValueError(
            "the sketch needs more coordinates for this threshold and miss probability"
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set after lowercasing A-Z and splitting on ASCII whitespace.

        If there are too few words for a full shingle, they form a single shorter one.
        """
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def alike(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        numerator, denominator = self.ratio
        overlap = len(left & right)
        return overlap > 0 and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return each text's shingle set, as defined by `SimilarityConfig.shingles`, as 64-bit hashes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words.vocabulary)), np.uint64
    )[words.codes]
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.minimum(shingle_words, np.diff(words.bounds))[words.owners]
    )
    text_ids = words.owners[starts]
    remaining = remaining[starts]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(
            shingles
            + word_hashes.take(starts + offset, mode="clip") * (remaining > offset)
        )

    text_id_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_ids, text_id_range)):
        shingles[start:end].sort()
    is_first = np.diff(text_ids, prepend=-1) > 0
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[is_first], text_id_range),
        shingles[is_first].view(np.int64),
    )


def sketch(sets: pa.ListArray, num_bins: int) -> np.ndarray:
    """Compute a sketch of `num_bins` values for each set, one per row.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    Each pass hashes every element to one bin, which keeps the minimum value from the first pass that
    hits it. A set is finished once all its bins are filled, so a large set costs about one hash per
    element instead of one per element per bin. After `num_bins` passes, each further pass sends all
    elements to one bin in turn, which fills every bin of even the smallest set without copying
    between bins (densification). The fraction of matching bins therefore satisfies the same Chernoff
    bounds as independent MinHashes.
    """
    empty_bin = np.iinfo(np.uint64).max
    pass_bits = (2 * num_bins).bit_length()
    sketches = np.full((len(sets), num_bins), empty_bin)
    elements = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * num_bins, sizes[active_sets])
    for pass_index, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements ^ seed)
        hashed_bins = ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
        bins = hashed_bins if pass_index < num_bins else pass_index - num_bins
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bins,
            hashes >> pass_bits | np.uint64(pass_index << (64 - pass_bits)),
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == empty_bin
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, sizes[active_sets])
            active_sets = active_sets[has_empty_bins]
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
    return sketches


def band_keys(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's shingle set size and one hash per LSH band. An empty set has no bands."""
    shingle_sets = shingle_hashes(texts, similarity.shingle_words)
    sizes = shingle_sets.value_lengths().to_numpy()
    num_bands, band_width = similarity.banding()
    sketches = sketch(shingle_sets, similarity.coordinates)[
        sizes > 0, : num_bands * band_width
    ]
    keys = mix64(sketches).reshape(-1, band_width).sum(axis=1)
    return sizes, pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes > 0)) * num_bands, keys.view(np.int64)
    )
