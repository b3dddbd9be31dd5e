"""Sliding windows that define the minimum length of a duplicate substring, in bytes or in words.

Both window types split a text into tokens with byte offsets, hash token n-grams to select anchors,
and encode tokens as integer ids for a suffix array. Distinct tokens never share an id.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

from tallylake.llm.batches import mix64

_HASHED_BYTES = 8
_FIRST_ANCHOR_BYTES = 64
_SECOND_ANCHOR_SLACK_BYTES = 16
_FIRST_ANCHOR_WORDS = 12
_SECOND_ANCHOR_SLACK_WORDS = 6
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class ByteWindow:
    """A window of `size` consecutive bytes."""

    size: int
    gap = b""

    def __post_init__(self) -> None:
        if self.size < _HASHED_BYTES:
            raise ValueError(f"repeats must be at least {_HASHED_BYTES} bytes long")

    def anchor_sizes(self) -> list[int]:
        shorter_sizes = (
            min(_FIRST_ANCHOR_BYTES, self.size // 2),
            self.size - _SECOND_ANCHOR_SLACK_BYTES,
        )
        return sorted(
            {self.size, *(size for size in shorter_sizes if size >= _HASHED_BYTES)}
        )

    def split(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the tokens with their start and exclusive end byte offsets."""
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return text, offsets[:-1], offsets[1:]

    def hashes(self, tokens: bytes, length: int) -> np.ndarray:
        """Hash the `length` tokens starting at each position."""
        packed_bytes = np.ndarray(
            len(tokens) - _HASHED_BYTES + 1, "<u8", tokens, strides=1
        ).copy()
        return _extend_hashes(mix64(packed_bytes), _HASHED_BYTES, length)

    def numbers(self, tokens: bytes) -> np.ndarray:
        return np.frombuffer(tokens, np.uint8)


@dataclass(frozen=True)
class WordWindow:
    """A window of `size` consecutive words, ignoring differences in ASCII whitespace."""

    size: int
    gap = b" "

    def __post_init__(self) -> None:
        if self.size < 2:
            raise ValueError("passages must be at least two words long")

    def anchor_sizes(self) -> list[int]:
        shorter_sizes = (
            min(_FIRST_ANCHOR_WORDS, self.size // 2),
            self.size - _SECOND_ANCHOR_SLACK_WORDS,
        )
        return sorted({self.size, *(size for size in shorter_sizes if size > 0)})

    def split(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        in_word = np.frombuffer((b" " + text + b" ").translate(_IS_WORD_BYTE), bool)
        offsets = np.flatnonzero(in_word[1:] != in_word[:-1])
        return text.split(), offsets[::2], offsets[1::2]

    def hashes(self, tokens: list[bytes], length: int) -> np.ndarray:
        return _extend_hashes(
            mix64(np.fromiter(map(crc32, tokens), np.uint64, len(tokens))), 1, length
        )

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        return pa.array(tokens, pa.binary()).dictionary_encode().indices.to_numpy()


Window = ByteWindow | WordWindow


def _extend_hashes(
    hashes: np.ndarray, current_length: int, target_length: int
) -> np.ndarray:
    """Extend n-gram hashes from `current_length` to `target_length` tokens by repeated doubling."""
    while current_length < target_length:
        step = min(current_length, target_length - current_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_length += step
    return hashes.view(np.int64)
