"""Benchmark contamination detection with SimHash, using only built-in Spark functions.

1. A window is a run of consecutive document words with the same length as some benchmark item. A
   lossless count filter prunes windows with too few benchmark shingles to pass step 4.
2. Each remaining window gets a 64-bit SimHash of its words (Charikar, 2002).
3. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item of that size within the
   Hamming radius: some block of the two fingerprints differs in at most `radius // blocks` bits, and
   the index lists all such variants of each item's blocks.
4. Candidates are verified by exact weighted containment of the item's shingles in the window.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import (
    bloom_join,
    content_key,
    join_index,
    let,
    wrap_in_struct,
    text_or_empty,
)
from tallylake.operators.joins import lookup
from tallylake.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_WORD_SEPARATOR = r"[^a-z\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a window to a benchmark item.

    They match if their fingerprints differ in at most `radius` bits and the window contains at least
    `threshold` of the item's distinct `shingle_words`-word shingles, by weight. Shingles shared by more
    items get lower weights, so a prompt template alone does not match. `blocks` controls the index
    layout and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or not 2 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                "need a word per shingle, a threshold in (0, 1], a radius from 0 and 2 to 64 blocks"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find benchmark items in documents, returning the id, `contaminated` and `matches` for each input row.

    `benchmark` must have `item_id` and `text`. For each item found, `matches` holds its `item_id`, the best
    `similarity` and the `first_word` of that window, with ties going to the earliest. The threshold is
    inclusive. Words are lowercased runs of letters and digits.

    Null or empty texts are not contaminated, and a text shorter than an item is a single window. Texts are
    never truncated. Items that are null or shorter than a shingle are indistinguishable from ordinary prose
    and never match. Duplicate rows get the same result, duplicate items count once, ids are only passed
    through and other columns are ignored.
    """
    doc_keys = docs.select(
        F.col(id_column).alias("id"),
        content_key(text_or_empty(text_column)).alias("key"),
    )
    matches = _find_matches(docs, benchmark, config, text_column).groupBy("key")
    matches = matches.agg(
        F.sort_array(
            F.collect_list(F.struct("item_id", "similarity", "first_word"))
        ).alias("matches")
    )
    return lookup(doc_keys, matches, ["key"]).select(
        F.col("id").alias(id_column),
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    match_counts = (
        _find_matches(docs, benchmark, config, text_column).groupBy("key").count()
    )
    joined = bloom_join(
        wrap_in_struct(docs, key=content_key(text_or_empty(text_column))),
        match_counts,
        ["key"],
        "left",
    )
    return joined.where(F.col("count").isNull()).select("row.*")


def simhash(words: Column) -> Column:
    """Compute a SimHash fingerprint by taking a majority vote on each bit of the word hashes."""

    def build_fingerprint(hashes: Column) -> Column:
        def append_bit(acc: Column, bit: Column) -> Column:
            ones = F.aggregate(
                hashes, F.lit(0), lambda count, value: count + F.bit_get(value, bit)
            )
            return F.shiftleft(acc, 1).bitwiseOR(
                (2 * ones > F.size(hashes)).cast("long")
            )

        return F.aggregate(
            F.sequence(F.lit(_FINGERPRINT_BITS - 1), F.lit(0)),
            F.lit(0).cast("long"),
            append_bit,
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), build_fingerprint)


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Join windows to items of the same `size` whose `item_fingerprint` is within `radius` bits of `fingerprint`.

    Each matching pair is returned once.
    """
    block_bounds = list(
        pairwise(_FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1))
    )
    block_radius = radius // num_blocks

    def split_blocks(fingerprint: Column) -> Column:
        return F.array(
            *(
                F.shiftright(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
                for low, high in block_bounds
            )
        )

    def build_flip_masks(width: int) -> Column:
        bit_sets = (
            bits
            for count in range(block_radius + 1)
            for bits in combinations(range(width), count)
        )
        masks = (sum(1 << bit for bit in bits) for bits in bit_sets)
        return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")

    index = items.select(
        "*",
        F.posexplode(split_blocks(F.col("item_fingerprint"))).alias("block", "value"),
    )
    index = index.withColumn(
        "flip",
        F.explode(
            F.array(*(build_flip_masks(high - low) for low, high in block_bounds))[
                F.col("block")
            ]
        ),
    )
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )

    probes = windows.select(
        "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "value")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    first_matching_block = (
        F.array_position(
            F.transform(
                split_blocks(diff_bits),
                lambda block: F.bit_count(block) <= block_radius,
            ),
            True,
        )
        - 1
    )
    pairs = join_index(probes, index, ["size", "block", "value"])
    return pairs.where(
        (F.bit_count(diff_bits) <= radius) & (F.col("block") == first_matching_block)
    ).drop("block", "value")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, text_column: str
) -> DataFrame:
    """Return `key`, `item_id`, `similarity` and `first_word` for each distinct matching (text, item) pair."""
    items = benchmark.select(
        "item_id", _tokenize(text_or_empty("text")).alias("words")
    ).distinct()
    items = items.withColumns(
        {"item": F.xxhash64("item_id", "words"), "size": F.size("words")}
    )
    items = items.where(F.col("size") >= config.shingle_words)
    items = materialize(items.withColumn("item_fingerprint", simhash(F.col("words"))))
    weights = _compute_shingle_weights(items, config.shingle_words)

    texts = docs.select(
        content_key(text_or_empty(text_column)).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    windows = materialize(
        _find_candidate_windows(texts, weights, config).withColumn(
            "fingerprint", simhash(F.col("words"))
        )
    )
    candidates = join_within_hamming_radius(
        windows, items.drop("words"), config.radius, config.blocks
    )

    shingles = candidates.select(
        "key",
        "start",
        "item",
        "item_id",
        _explode_shingles(config.shingle_words).alias("shingle"),
    )
    shingles = join_index(shingles, weights.drop("size"), ["item", "shingle"]).groupBy(
        "key", "start", "item", "item_id"
    )
    scored = shingles.agg((F.sum("weight") / F.max("total")).alias("similarity"))
    verified = scored.where(F.col("similarity") >= config.threshold).groupBy(
        "key", "item_id"
    )
    return verified.agg(
        F.max("similarity").alias("similarity"),
        F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"),
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR), "")


def _explode_shingles(width: int) -> Column:
    """Explode `words` into one row per distinct shingle. Requires at least `width` words."""
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return F.explode(F.array_distinct(shingles))


def _compute_shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Return each item's shingles with their IDF `weight` and the item's `total` weight.

    Weights are integers so that sums do not depend on aggregation order.
    """
    shingles = items.select("item", "size", _explode_shingles(width).alias("shingle"))
    weight = F.round(1000 * F.log1p(items.count() / F.count("*"))).cast("long")
    weighted = lookup(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )
    return materialize(
        weighted.join(
            weighted.groupBy("item").agg(F.sum("weight").alias("total")), "item"
        )
    )


def _find_candidate_windows(
    texts: DataFrame, weights: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `key`, `size`, `start` and `words` for each window that shares enough shingles with items of its size."""
    width = config.shingle_words
    min_hits = F.greatest(
        F.floor(config.threshold * F.max("total") / F.max("weight")), F.lit(1)
    ).cast("int")
    required_hits = weights.groupBy("item", "size").agg(min_hits.alias("fewest"))
    required_hits = required_hits.groupBy("size").agg(F.min("fewest").alias("needed"))
    shingle_index = (
        weights.select(F.xxhash64(F.split("shingle", " ")).alias("hash"), "size")
        .distinct()
        .join(required_hits, "size")
    )

    tokenized = texts.select("key", _tokenize(F.col("text")).alias("words"))
    # Use explode_outer: with a plain explode, Spark tokenizes every text again to filter out empty arrays.
    positions = F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )
    shingle_hash = F.xxhash64(F.slice("words", F.col("place") + 1, width)).alias("hash")
    shingles = tokenized.withColumn("place", positions).select(
        "key", "place", F.size("words").alias("length"), shingle_hash
    )
    hits = join_index(shingles, shingle_index, ["hash"]).groupBy(
        "key", "length", "size", "needed"
    )
    hits = hits.agg(F.sort_array(F.collect_set("place")).alias("places")).where(
        F.size("places") >= F.col("needed")
    )
    ranges = (
        hits.select("key", "size", F.inline(_window_start_ranges(width)))
        .where("first <= last")
        .groupBy("key")
    )
    ranges = ranges.agg(
        F.collect_list(F.struct("size", "first", "last")).alias("ranges")
    )

    candidates = bloom_join(texts, ranges, ["key"], "inner").dropDuplicates(["key"])
    candidates = candidates.withColumn("words", _tokenize(F.col("text"))).select(
        "key", "words", F.inline("ranges")
    )
    windows = candidates.withColumn("start", F.explode(F.sequence("first", "last")))
    return windows.select(
        "key",
        "size",
        "start",
        F.slice("words", F.col("start") + 1, F.col("size")).alias("words"),
    )


def _window_start_ranges(width: int) -> Column:
    """For each hit, return the `first` and `last` start of windows where it is the first of at least `needed` hits."""
    positions = F.col("places")
    min_hits = F.col("needed")
    size = F.col("size")

    def get_start_range(hit_index: Column) -> Column:
        first = F.greatest(
            positions[hit_index + min_hits - 1] + width - size,
            F.get(positions, hit_index - 1) + 1,
            F.lit(0),
        )
        last = F.least(
            positions[hit_index], F.greatest(F.col("length") - size, F.lit(0))
        )
        return F.struct(first.alias("first"), last.alias("last"))

    return F.transform(
        F.sequence(F.lit(0), F.size(positions) - min_hits), get_start_range
    )
