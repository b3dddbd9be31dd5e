"""Skew-tolerant many-to-one joins and union by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed toward one key or null, to a lookup table with one row per key.

    The lookup table usually comes from an aggregate or window over the same keys. Spark would reuse
    that partitioning, but adaptive query execution (AQE) splits a skewed join partition only when both
    sides come directly from a shuffle. Adding an extra join key forces that shuffle.
    """
    # Equal keys of different type widths hash differently, so cast both sides to the same type first.
    key_hash = F.hash(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose keys may be in `lookup_df` and definite non-matches.

    Each key sets three bits in one of `num_words` 64-bit words, which are broadcast. Null is treated as a regular key.
    """

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
            "_word", F.pmod("_hash", F.lit(num_words))
        )

    key_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = (
        add_hash_columns(lookup_df)
        .groupBy("_word")
        .agg(F.bit_or(key_bits).alias("_mask"))
    )
    joined = add_hash_columns(df).join(F.broadcast(bloom_filter), "_word", "left")
    might_contain = F.col("_mask").bitwiseAND(key_bits).eqNullSafe(key_bits)
    return joined.where(might_contain).select(*df.columns), joined.where(
        ~might_contain
    ).select(*df.columns)
