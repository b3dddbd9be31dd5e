"""Document quality filtering based on cross-document line frequency.

A line that appears in many documents from the same host is treated as boilerplate for that host.
Boilerplate lines are removed, and documents with too little remaining content are rejected. Each text is
scanned once to build a profile of counts and line hashes; all cross-document aggregation uses these profiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallylake.llm.batches import TokenizedTexts, map_texts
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

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_REPEAT_WINDOW = 3
_PROFILE_SCHEMA = (
    "n_words long, n_repeat_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "lines array<struct<line_no int, line long, words int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's distinct documents
    and in more than `max_line_share` of them. A document fails the base rules if it has fewer than
    `min_words` words or more than `max_repeat_percent` of its words are in repeated trigrams. It is also
    rejected if less than `min_left_percent` of its words remain after boilerplate removal.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_words: int = 50
    max_repeat_percent: int = 50
    min_left_percent: int = 50


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the id, quality metrics and filter result for each input row.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words),
    `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words`, followed by `base_failed`, `kept`, `n_boilerplate_lines` and `n_boilerplate_words`.

    For boilerplate matching, lines are lowercased, digits become 0 and whitespace is collapsed. Identical
    texts from one host, including duplicate rows, count as one document, so copies are left to deduplication.
    Null text is treated as empty and fails the base rules. Null hosts are grouped as one host. Ids are
    passed through, and other columns are ignored. A count equal to its threshold passes. Texts are never truncated.
    """
    evaluated = _evaluate_quality_rules(
        docs, rules, F.col(id_column), text_column, host_column
    )
    return evaluated.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.coalesce(F.array_size("boilerplate"), F.lit(0))
        .cast("long")
        .alias("n_boilerplate_lines"),
        "n_boilerplate_words",
    )


def clean_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with boilerplate lines removed. Other columns are unchanged."""
    evaluated = _evaluate_quality_rules(docs, rules, F.lit(0), text_column, host_column)
    changes = evaluated.where(~F.col("kept") | F.col("boilerplate").isNotNull())
    changes = changes.select(
        "key", "kept", F.when(F.col("kept"), F.col("boilerplate")).alias("boilerplate")
    ).distinct()
    rows = bloom_join(
        wrap_in_struct(docs, key=_document_key(text_column, host_column)),
        changes,
        ["key"],
        "left",
    )

    text = F.col("row")[text_column]
    cleaned = F.when(F.col("boilerplate").isNull(), text).otherwise(
        _remove_lines(text, F.col("boilerplate"))
    )
    rows = rows.where(F.coalesce("kept", F.lit(True)))
    return rows.select(
        F.col("row").withField(f"`{text_column}`", cleaned).alias("row")
    ).select("row.*")


def _evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules,
    row_id: Column,
    text_column: str,
    host_column: str,
) -> DataFrame:
    texts = docs.select(
        row_id.alias("id"),
        _document_key(text_column, host_column).alias("key"),
        F.xxhash64(host_column).alias("host"),
        text_or_empty(text_column).alias("text"),
    )
    profiles = materialize(map_texts(texts, _profile_texts, _PROFILE_SCHEMA))
    metrics = lookup(
        profiles.drop("lines"), _find_boilerplate_lines(profiles, rules), ["key"]
    ).fillna({"n_boilerplate_words": 0})

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_much_boilerplate = (
        100 * (n_words - F.col("n_boilerplate_words"))
        < rules.min_left_percent * n_words
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~too_much_boilerplate}
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each distinct document that has any."""
    unique_docs = profiles.select("key", "host", "lines").dropDuplicates(["key"])
    host_counts = profiles.groupBy("host").agg(
        F.count_distinct("key").alias("host_documents")
    )
    grouped_lines = unique_docs.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    ).groupBy("host", "line")
    candidate_lines = lookup(
        grouped_lines.count().where(F.col("count") > rules.max_line_documents),
        host_counts,
        ["host"],
    )
    frequent_lines = candidate_lines.where(
        F.col("count") > rules.max_line_share * F.col("host_documents")
    ).select("host", "line")

    matches = join_index(
        unique_docs.select("key", "host", F.inline("lines")),
        frequent_lines,
        ["host", "line"],
    )
    return matches.groupBy("key").agg(
        F.sort_array(F.collect_list("line_no")).alias("boilerplate"),
        F.sum("words").alias("n_boilerplate_words"),
    )


def _document_key(text_column: str, host_column: str) -> Column:
    return content_key(
        F.concat_ws(" ", F.xxhash64(host_column), text_or_empty(text_column))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def _profile_texts(texts: pa.Array) -> tuple:
    tokens = TokenizedTexts.of(texts)
    return (
        np.diff(tokens.bounds),
        _count_repeated_words(tokens),
        *zip(*map(_compute_text_metrics, texts.to_pylist()), strict=True),
    )


def _compute_text_metrics(
    text: str,
) -> tuple[int, int, int, list[tuple[int, int, int]]]:
    encoded = text.encode()
    non_blank_lines = [line for line in encoded.split(b"\n") if line.strip()]
    normalised = map(
        bytes.split, text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n")
    )
    return (
        len(text) - len(encoded) + len(encoded.translate(None, _WHITE_SPACE)),
        len(encoded) - len(encoded.translate(None, _SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        [
            (line_no, xxh3_64_intdigest(b" ".join(line)) - 2**63, len(line))
            for line_no, line in enumerate(normalised)
            if line
        ],
    )


def _count_repeated_words(tokens: TokenizedTexts) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text. N-grams get exact ids rather than hashes."""
    starts = np.flatnonzero(tokens.remaining() >= _REPEAT_WINDOW)
    ngram_ids = tokens.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = pd.factorize(
            ngram_ids * len(tokens.vocabulary) + tokens.codes[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    repeat_mask = np.zeros(len(tokens.codes), bool)
    repeat_mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(tokens.owners[repeat_mask], minlength=len(tokens.bounds) - 1)
