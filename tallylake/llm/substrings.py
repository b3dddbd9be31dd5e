"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of the minimum length that counts as a duplicate. Its anchor (minimizer) is the
minimum hash over its substrings of a fixed shorter length, so equal windows have equal anchors regardless
of position. This lets Spark partition the suffixes of the corpus into shards that are sorted independently:

1. Consecutive windows with the same anchor form a segment (`stretch` in column names). A segment whose
   anchor occurs nowhere else contains no duplicates, so its text is never shuffled.
2. The remaining segments are extracted once per text, however often they occur in it. Identical segments
   are aggregated with a count so that each is shuffled once, then partitioned by anchor.
3. A suffix array is built for each shard of a few megabytes, and adjacent suffixes are compared byte for byte.

Skewed anchors with too many distinct segments, such as those at the boundary of a passage shared by many
documents, are reprocessed recursively with longer anchors, up to the full window size. Hashes therefore
only determine where a suffix is sorted, never what is removed.

Word-level duplicate passages are found by the same algorithm, with words as tokens instead of bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import map_texts, slice_batches
from tallylake.llm.frames import (
    bloom_join,
    content_key,
    let,
    prefix_scan,
    sieve,
    text_or_empty,
)
from tallylake.llm.repeat_windows import ByteWindow, Window, WordWindow
from tallylake.llm.suffix_array import SuffixSorter
from tallylake.operators.joins import lookup
from tallylake.sources.scratch import materialize

_MAX_SEGMENT_WINDOWS = 1024
_HASH_BATCH_WINDOWS = 1 << 16
_SHARD_BYTES = 1 << 21
_SEGMENTS_SCHEMA = (
    "stretches array<struct<anchor long, starts array<int>, size int, recurs boolean>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_anchor_stretches: int = 256,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings, returning each input row's id, `n_bytes`, `removed` ranges and `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also occurs
    elsewhere, in the same or another row. Occurrences may overlap, and all of them are removed, so no
    tie-breaking is needed. Each range has a `start` and an exclusive `end`. `kept` is binary because a range
    boundary can split a multibyte character. `max_anchor_stretches` limits the distinct segments that one
    anchor sends to a task and does not affect the result.

    A passage of many short words can still be under `min_bytes`. If `passage_words` is set, a second search
    adds a `passages` column for unmodified texts: the byte ranges in which that many consecutive words also
    occur elsewhere in the input, ignoring whitespace differences. These are only reported, never removed.
    The column is null for texts with removed ranges, which are already known to contain duplicates.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are searched
    without truncation. Identical rows count as duplicates of each other. Ids are only passed through; other
    columns are ignored.
    """
    byte_window = ByteWindow(min_bytes)
    word_window = None if passage_words is None else WordWindow(passage_words)
    text_bytes = text_or_empty(text_column).cast("binary")
    texts = docs.select(
        F.col(id_column).alias("id"),
        content_key(text_bytes).alias("key"),
        text_bytes.alias("text"),
    )

    def find_ranges(
        window: Window, known_duplicates: DataFrame | None = None
    ) -> DataFrame:
        counted_texts = texts.select("key", "text", F.lit(1).alias("copies"))
        return _find_duplicate_ranges(
            counted_texts,
            window,
            window.anchor_sizes(),
            max_anchor_stretches,
            known_duplicates,
        )

    ranges = find_ranges(byte_window)
    extra_columns = []
    if word_window:
        ranges = materialize(ranges)
        ranges = ranges.join(
            find_ranges(word_window, ranges).withColumnRenamed("removed", "passages"),
            "key",
            "full",
        )
        extra_columns = [
            F.when(F.isnull("removed"), F.coalesce("passages", F.array())).alias(
                "passages"
            )
        ]
    removed, text = F.col("removed"), F.col("text")
    return bloom_join(texts, ranges, ["key"], "left").select(
        F.col("id").alias(id_column),
        F.length(text).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.array()).alias("removed"),
        F.when(removed.isNull(), text)
        .otherwise(let(text, lambda full_text: _remove_ranges(full_text, removed)))
        .alias("kept"),
        *extra_columns,
    )


def _find_duplicate_ranges(
    texts: DataFrame,
    window: Window,
    anchor_sizes: Sequence[int],
    max_segments: int,
    known_duplicates: DataFrame | None = None,
) -> DataFrame:
    """Return the `key` and `removed` ranges of each text that contains duplicates.

    Each input row represents `copies` occurrences of its text. Texts whose key is in `known_duplicates`
    still count as matches for other texts, but their own ranges may be incomplete.
    """
    segments = _find_shared_segments(texts, window, anchor_sizes[0], known_duplicates)
    segment_counts = segments.groupBy("anchor").agg(
        F.count_distinct("stretch").alias("stretches")
    )
    skewed_anchors = (
        materialize(segment_counts.where(F.col("stretches") > max_segments))
        if len(anchor_sizes) > 1
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        matches = _search_shards(_deduplicate_segments(segments), window)
    else:
        skewed_segments, regular_segments = map(
            _deduplicate_segments, sieve(segments, skewed_anchors, ["anchor"])
        )
        skewed_matches = _find_duplicate_ranges(
            materialize(skewed_segments.drop("anchor")),
            window,
            anchor_sizes[1:],
            max_segments,
        )
        matches = _search_shards(regular_segments, window).unionByName(skewed_matches)

    def shift_ranges(offset: Column) -> Column:
        fields = ("start", "end")
        return F.transform(
            "removed",
            lambda span: F.struct(
                *((offset + span[field]).alias(field) for field in fields)
            ),
        )

    occurrences = segments.select("key", "stretch", "starts").distinct()
    matched_occurrences = lookup(
        occurrences, matches.withColumnRenamed("key", "stretch"), ["stretch"], "inner"
    )
    absolute_ranges = F.flatten(F.transform("starts", shift_ranges))
    ranges = matched_occurrences.groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_list(absolute_ranges))).alias("ranges")
    )
    return ranges.select("key", _merge(F.col("ranges")).alias("removed"))


def _deduplicate_segments(cut: DataFrame) -> DataFrame:
    return cut.groupBy("anchor", F.col("stretch").alias("key"), "text").agg(
        F.sum("copies").alias("copies")
    )


def _find_shared_segments(
    texts: DataFrame,
    window: Window,
    anchor_size: int,
    known_duplicates: DataFrame | None,
) -> DataFrame:
    """Return each text's distinct segments whose anchor occurs more than once, with their `starts`, `text` and digest."""
    segments = map_texts(
        texts,
        partial(_split_into_segments, window=window, anchor_size=anchor_size),
        _SEGMENTS_SCHEMA,
    )
    flagged_segments = segments = materialize(segments)
    needs_search = F.sum(F.col("copies") + F.col("recurs").cast("int")) > 1
    if known_duplicates is not None:
        flagged_segments = bloom_join(
            segments,
            known_duplicates.select("key", F.lit(True).alias("settled")),
            ["key"],
            "left",
        )
        needs_search &= F.bool_or(F.isnull("settled"))
    by_anchor = flagged_segments.select("*", F.inline("stretches")).groupBy("anchor")
    shared_anchors = (
        by_anchor.agg(needs_search.alias("needed")).where("needed").select("anchor")
    )

    candidates = bloom_join(
        segments.select("key", F.inline("stretches")),
        shared_anchors,
        ["anchor"],
        "inner",
    ).groupBy("key")
    candidates = candidates.agg(
        F.collect_set(F.struct("starts", "size", "anchor")).alias("wanted")
    )

    def extract_segments(full_text: Column) -> Column:
        def with_text(segment: Column) -> Column:
            return segment.withField(
                "text", F.substr(full_text, segment["starts"][0] + 1, segment["size"])
            )

        return F.transform(F.sort_array("wanted"), with_text)

    shared_segments = bloom_join(texts, candidates, ["key"], "inner")
    shared_segments = shared_segments.select(
        "key", "copies", F.inline_outer(let(F.col("text"), extract_segments))
    )
    copies = F.col("copies") * F.size("starts")
    return materialize(
        shared_segments.withColumns(
            {"copies": copies, "stretch": content_key(F.col("text"))}
        )
    )


def _split_into_segments(
    texts: pa.Array, window: Window, anchor_size: int
) -> list[list]:
    def iter_segments(text: bytes) -> Iterator[tuple[int, list[int], int, bool]]:
        tokens, token_starts, token_ends = window.split(text)
        for offset in range(0, len(tokens) - window.size + 1, _HASH_BATCH_WINDOWS):
            hashes = window.hashes(
                tokens[offset : offset + _HASH_BATCH_WINDOWS + window.size - 1],
                anchor_size,
            )
            anchors = _sliding_minimum(hashes, window.size - anchor_size + 1)
            bounds = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                len(anchors),
            ]
            # A segment can contain internal duplicates, but only if its anchor hash occurs more than once.
            candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
            repeated_hashes = set(
                candidate_hashes[1:][
                    candidate_hashes[1:] == candidate_hashes[:-1]
                ].tolist()
            )
            starts_by_segment = defaultdict(list)
            for anchor, run_start, run_end in zip(
                anchors[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False
            ):
                for start in range(
                    offset + run_start, offset + run_end, _MAX_SEGMENT_WINDOWS
                ):
                    stop = (
                        min(offset + run_end, start + _MAX_SEGMENT_WINDOWS)
                        + window.size
                        - 1
                    )
                    start_byte = token_starts.item(start)
                    starts_by_segment[
                        anchor, text[start_byte : token_ends.item(stop - 1)]
                    ].append(start_byte)
            for (anchor, segment), starts in starts_by_segment.items():
                yield anchor, starts, len(segment), anchor in repeated_hashes

    return [[list(iter_segments(text)) for text in texts.to_pylist()]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _search_shards(segments: DataFrame, window: Window) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        shard, shard_bytes = [], 0
        for _, anchor_rows in groupby(rows, itemgetter("anchor")):
            if shard_bytes >= _SHARD_BYTES:
                yield _search_shard(shard, window)
                shard, shard_bytes = [], 0
            for row in anchor_rows:
                shard.append(row)
                shard_bytes += len(row["text"])
        if shard:
            yield _search_shard(shard, window)

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, "key binary, removed array<struct<start int, end int>>"
    )


def _search_shard(segments: list[dict], window: Window) -> pa.RecordBatch:
    """Return the duplicate byte ranges in a shard, with one row per segment that has any.

    A window is a duplicate if it equals a neighbour in the suffix array or its segment has multiple copies.
    """
    texts = [row["text"] + window.gap for row in segments]
    tokens, token_starts, token_ends = window.split(b"".join(texts))
    segment_ends = np.searchsorted(
        token_starts, np.cumsum([len(text) for text in texts])
    )
    sizes = np.diff(segment_ends, prepend=0)
    window_fits = np.repeat(segment_ends - window.size, sizes) >= np.arange(
        segment_ends[-1]
    )
    token_ids = window.numbers(tokens)
    stride = token_ids.itemsize
    is_duplicate = SuffixSorter(token_ids.tobytes()).repeated(
        np.flatnonzero(window_fits) * stride, window.size * stride
    )[::stride]
    is_duplicate |= window_fits & np.repeat(
        [row["copies"] > 1 for row in segments], sizes
    )

    first, end = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_ids = np.searchsorted(segment_ends, first, side="right")
    offsets = token_starts[segment_ends - sizes][segment_ids]
    unique_segment_ids, bounds = np.unique(segment_ids, return_index=True)
    keys = pa.array([row["key"] for row in segments], pa.binary()).take(
        unique_segment_ids
    )
    start = (token_starts[first] - offsets).astype(np.int32)
    end = (token_ends[end + window.size - 2] - offsets).astype(np.int32)
    ranges = pa.StructArray.from_arrays([start, end], ["start", "end"])
    removed = pa.ListArray.from_arrays(
        np.append(bounds, len(segment_ids)).astype(np.int32), ranges
    )
    return pa.record_batch({"key": keys, "removed": removed})


def _merge(ranges: Column) -> Column:
    """Merge sorted ranges that overlap or touch. A new group begins when a range starts after all earlier ones end."""

    def merge_groups(max_ends: Column) -> Column:
        def build_ranges(group_starts: Column) -> Column:
            def build_range(group_start: Column, i: Column) -> Column:
                end = max_ends[F.coalesce(F.get(group_starts, i + 1), F.size(ranges))]
                return F.struct(
                    ranges[group_start]["start"].alias("start"), end.alias("end")
                )

            return F.transform(group_starts, build_range)

        indices = F.sequence(F.lit(0), F.size(ranges) - 1)
        return let(
            F.filter(indices, lambda i: (i == 0) | (ranges[i]["start"] > max_ends[i])),
            build_ranges,
        )

    return let(prefix_scan(ranges["end"], F.greatest), merge_groups)


def _remove_ranges(text: Column, ranges: Column) -> Column:
    """Return the bytes outside `ranges`. `array_join` only accepts strings, but the casts preserve every byte."""
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(text))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
