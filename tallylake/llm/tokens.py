"""Tokenize documents and split them into chunks that fit in a training sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm.batches import TokenizedTexts, map_texts
from tallylake.llm.frames import text_or_empty

_ID = np.dtype("<u4")
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256
_MARKER = "~"


@dataclass(frozen=True)
class Vocabulary:
    """The path of a `tokenizers` file and its end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and encodes each word independently. Each distinct
    word is then encoded once, which is many times faster and produces the same ids.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    id_column: str,
    text_column: str,
    with_ids: bool,
) -> DataFrame:
    """Return one row per chunk: `id`, `piece`, `start`, `length`, `ids_crc32` and `ids` (null unless `with_ids`).

    The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )
    end_token = np.array([vocabulary.end_id], _ID).tobytes()

    def split_into_chunks(encoded: bytes) -> Iterator[tuple]:
        ids = np.frombuffer(encoded + end_token, _ID)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield chunk_index, start, len(chunk), zlib.crc32(chunk), (
                chunk.astype(np.int32) if with_ids else None
            )

    def tokenize_batch(texts: pa.Array) -> list[list]:
        encoder = _get_encoder(definition.value)
        encoded = (
            encoder.by_word(texts) if vocabulary.by_word else encoder.by_text(texts)
        )
        return [[list(split_into_chunks(ids)) for ids in encoded]]

    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    output_schema = "pieces array<struct<piece int, start long, length long, ids_crc32 long, ids array<int>>>"
    return map_texts(texts, tokenize_batch, output_schema).select(
        "id", F.inline("pieces")
    )


class _Encoder:
    """Encodes texts as token ids, serialized as little-endian bytes."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker = np.frombuffer(self._encode([_MARKER])[0], _ID)
        self._known: dict[str, bytes] = {}

    def by_text(self, texts: pa.Array) -> list[bytes]:
        return self._encode(texts.to_pylist())

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        encoded = list(map(self._known.get, words.vocabulary))
        for codes in batched(
            [code for code, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
        ):
            uncached_words = [words.vocabulary[code] for code in codes]
            for code, word, ids in zip(
                codes, uncached_words, self._encode_words(uncached_words), strict=True
            ):
                encoded[code] = ids
                # Frequent words tend to appear early, so cache the first words seen and never evict.
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = ids
        ids_per_text = pa.ListArray.from_arrays(
            words.bounds, pa.array(encoded, pa.binary()).take(words.codes)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode all words in one marker-delimited call, or one by one if their ids collide with the marker's."""
        [joined] = self._encode([f" {_MARKER} ".join([*words, ""])])
        markers = (
            np.flatnonzero(np.isin(np.frombuffer(joined, _ID), self._marker))
            * _ID.itemsize
        )
        if len(markers) != len(words):
            return self._encode(words)
        return [
            joined[start + _ID.itemsize : end]
            for start, end in pairwise([-_ID.itemsize, *markers.tolist()])
        ]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, _ID).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
