"""Helpers for processing Arrow batches of text within a task, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 21


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `max_bytes` of column `text`, plus one row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable[Sequence]],
    result_ddl: str,
    max_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of the non-null `text` column, replacing it with the columns in `result_ddl`."""
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(result_ddl)
    names = passthrough_schema.names
    types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(batch["text"]), types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(names).columns, *results],
                names=[*names, *result_schema.names],
            )

    return df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *result_schema]).toNullable()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with the words dictionary-encoded."""

    vocabulary: list[str]
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a batch of texts.

        Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`. Text `t` spans words
        `bounds[t]:bounds[t + 1]`.
        """
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(non_empty).dictionary_encode()
        owners = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
        return cls(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(),
            words.indices.to_numpy(),
            owners,
            bounds,
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[self.owners + 1] - np.arange(len(self.codes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
