"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import concat, lookup, split_by_bloom_filter
from tallylake.sources.scratch import materialize

BROADCAST_ROWS_CONFIG_KEY = "spark.tallylake.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_FILTER_WORDS = 1 << 18
_SCAN_CHUNK_SIZE = 128


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_key(value: Column) -> Column:
    """Return a 128-bit digest of a text or binary value.

    Operators use it instead of an id as the join key for their results, so duplicates are processed
    once and null or duplicate ids cannot attach results to the wrong document.
    """
    # Keep the key non-nullable, or Spark computes it a second time to filter out nulls before a join.
    return F.coalesce(F.unhex(F.substring(F.sha2(value, 256), 1, 32)), F.lit(b""))


def wrap_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `extra_columns` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def sieve(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose keys may be in `lookup_df` and rows whose keys are not.

    Uses a Bloom filter that sets three bits per key in one of 262,144 words, which bounds the broadcast size.
    Beyond a few million keys the false positive rate grows, which costs time but never drops a row.
    """
    return split_by_bloom_filter(df, lookup_df, keys, _FILTER_WORDS)


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join a large DataFrame to a sparse lookup table, shuffling only rows that pass the Bloom filter in `sieve`."""
    lookup_df = materialize(lookup_df)
    candidates, unmatched = sieve(df, lookup_df, keys)
    joined = lookup(candidates, lookup_df, keys, how)
    return concat([joined, unmatched]) if how == "left" else joined


def join_index(df: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a narrow table that is small for most corpora, such as a benchmark index.

    The index is counted, and broadcast if it has at most `spark.tallylake.broadcastRows` rows (default
    500,000). Larger indexes fall back to `bloom_join`.
    """
    index = materialize(index)
    if index.count() <= int(
        df.sparkSession.conf.get(
            BROADCAST_ROWS_CONFIG_KEY, str(_DEFAULT_BROADCAST_ROWS)
        )
    ):
        return df.join(F.broadcast(index), list(keys))
    return bloom_join(df, index, keys, "inner")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers, starting with 0.

    Appending to a Spark array copies it, so this scans short chunks first and then their totals.
    """

    def scan(values: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            values,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: F.slice(
                scan(F.slice(values, start, _SCAN_CHUNK_SIZE)), 2, _SCAN_CHUNK_SIZE
            ),
        )

    def merge_chunks(chunks: Column) -> Column:
        prefixes = F.slice(
            scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1))),
            1,
            F.size(chunks),
        )
        return F.flatten(
            F.zip_with(
                chunks,
                prefixes,
                lambda chunk, prefix: F.transform(chunk, lambda x: combine(prefix, x)),
            )
        )

    return let(let(F.array_prepend(numbers, 0), scan_chunks), merge_chunks)
