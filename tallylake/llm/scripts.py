"""Tokenization of texts into single-script words, with hashed character n-gram features."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_BITS = 18

# Inclusive code point ranges of each script's Unicode blocks. All other letters share one fallback script.
_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
_UNSPACED_SCRIPTS = ("Thai", "Kana", "Han")
_NON_LETTER = 0
NUM_SCRIPTS = len(_RANGES) + 2

# Odd multipliers that hash a letter and its two neighbours to 32 bits.
_OWN = np.uint32(0x9E3779B1)
_BEFORE = np.uint32(0x85EBCA77)
_AFTER = np.uint32(0xC2B2AE3D)


@dataclass(frozen=True)
class ScriptWords:
    """The words in a batch of texts. In scripts written without spaces, each letter is treated as a word.

    The words of text `t` are at `bounds[t]:bounds[t + 1]`. Each word has a script id, a code point offset within
    its text and a length. Each array in `features` has one hash per letter, concatenated across all words.
    """

    bounds: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    features: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, texts: pa.Array) -> ScriptWords:
        """Lowercase and tokenize the texts, hashing the unigram and centred trigram at each letter."""
        joined_text = " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        script_lookup, is_unspaced = _build_script_tables()
        scripts = script_lookup[code_points]
        is_letter = scripts != _NON_LETTER

        run_starts = (
            np.flatnonzero((scripts[1:] != scripts[:-1]) | is_unspaced[scripts[1:]]) + 1
        )
        is_word = is_letter[run_starts[:-1]]
        starts = run_starts[:-1][is_word]
        lengths = np.diff(run_starts)[is_word]
        text_starts = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1)) + 1
        bounds = np.searchsorted(starts, text_starts)

        code_points = code_points * is_letter + np.uint32(1)
        unigrams = code_points[1:-1] * _OWN
        trigrams = unigrams + code_points[:-2] * _BEFORE + code_points[2:] * _AFTER
        features = tuple(
            hashes[is_letter[1:-1]] >> (32 - FEATURE_BITS)
            for hashes in (unigrams, trigrams)
        )
        return cls(
            bounds,
            scripts[starts],
            starts - np.repeat(text_starts[:-1], np.diff(bounds)),
            lengths,
            features,
        )


@cache
def _build_script_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's script id and whether each script is written without spaces."""
    script_ids = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(_RANGES.values(), start=1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    script_ids[
        ~np.char.isalpha(np.arange(len(script_ids), dtype=np.uint32).view("U1"))
    ] = _NON_LETTER
    return script_ids, np.array(
        [False, *(name in _UNSPACED_SCRIPTS for name in _RANGES), False]
    )
