"""Tests for substring deduplication: suffix arrays against a naive sort, and removal against brute-force window counts."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallylake.llm.queries import repeated_substrings
from tallylake.llm.substrings import remove_duplicate_substrings
from tallylake.llm.suffix_array import SuffixSorter, difference_cover
from tallylake.operators.joins import lookup
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, sample, generate_sentence


def reference_substring_removal(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + min_bytes]
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if counts[text[n : n + min_bytes]] > 1:
                duplicate_mask[n : n + min_bytes] = b"x" * min_bytes
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes


def assert_removal_matches_reference(spark, rows, min_bytes, **kwargs):
    actual = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, **kwargs
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ]
    assert_rows_equal(actual, reference_substring_removal(rows, min_bytes))


def reference_duplicate_passages(rows, min_words):
    def iter_ngrams(text):
        words = text.split()
        spans = [match.span() for match in re.finditer(rb"\S+", text)]
        for n in range(len(words) - min_words + 1):
            yield tuple(words[n : n + min_words]), spans[n][0], spans[
                n + min_words - 1
            ][1]

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(ngram for text in texts for ngram, _, _ in iter_ngrams(text))
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for ngram, start, end in iter_ngrams(text):
            if counts[ngram] > 1:
                duplicate_mask[start:end] = b"x" * (end - start)
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def assert_passages_match_reference(spark, rows, min_words, **kwargs):
    actual = remove_duplicate_substrings(
        documents(spark, rows), passage_words=min_words, **kwargs
    ).collect()
    actual = [(*row[:2], row.removed, bytes(row.kept), row.passages) for row in actual]
    expected = zip(
        reference_substring_removal(rows, 400),
        reference_duplicate_passages(rows, min_words),
        strict=True,
    )
    assert_rows_equal(
        actual,
        [
            (*removal, None if removal[2] else passages)
            for removal, passages in expected
        ],
    )


def test_difference_cover_generates_all_residues():
    for period in range(1, 130):
        cover = difference_cover(period)
        assert set(((cover[:, None] - cover) % period).ravel()) == set(range(period))


@pytest.mark.parametrize("period", [3, 16, 64])
def test_concatenated_buckets_equal_suffix_array(period):
    rng = Random(period)
    noise = bytes(rng.choices(b"\x00\x01\xff", k=300))
    for text in (
        b"a",
        b"banana",
        b"a" * 500,
        bytes(300),
        b"abc" * 200,
        noise,
        noise * 3 + bytes(70),
    ):
        buckets = SuffixSorter(text, period).buckets(np.arange(len(text)), size=40)
        assert np.concatenate([bucket for bucket, _ in buckets]).tolist() == sorted(
            range(len(text)), key=lambda n: text[n:]
        )


def test_removal_handles_edge_case_rows_and_min_length_boundary(spark, either_join):
    passage = generate_sentence("passage", 100)[:400]
    short_passage = generate_sentence("other", 100)[:399]
    long_text = generate_sentence("long", 25_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                "short",
                "short",
                f"X{passage}Y",
                f"Z{passage}",
                f"X{short_passage}Y",
                f"Z{short_passage}W",
            ]
        ),
        (10, "q" * 400),
        (11, "r" * 401),
        (12, f"{generate_sentence(1, 20)} {'na ' * 3000}{generate_sentence(2, 20)}"),
        (13, f"é{generate_sentence(3, 70)}é"),
        (14, f"©{generate_sentence(3, 70)}è"),
        (15, long_text + long_text[65_400:66_000]),
        (16, passage[:200]),
        (17, passage[200:]),
        (18, f"<{passage}{long_text[:400]}>"),
        *[(None, generate_sentence("twice", 80))] * 2,
    ]
    assert_removal_matches_reference(spark, rows, 400)


def test_removal_matches_reference_with_skewed_anchors(spark):
    rng = Random(0)
    passage = generate_sentence("shared", 40)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 90)))

    rows = [
        (
            n,
            generate_noise()
            + passage[rng.randint(0, 100) : rng.randint(150, 250)]
            + generate_noise(),
        )
        for n in range(80)
    ]
    assert_removal_matches_reference(spark, rows, 100, max_anchor_stretches=2)


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the input and output row counts of each join between occurrences and their duplicate spans."""
    counts = []

    def lookup_spy(occurrences_df, *args):
        joined_df = lookup(occurrences_df, *args)
        counts.append((occurrences_df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr("tallylake.llm.substrings.lookup", lookup_spy)
    return counts


def test_shared_periodic_text_is_not_joined_once_per_byte(spark, joined_rows):
    rows = [(n, f"{n}<{'la di ' * (150 + n)}>{n}") for n in range(12)]
    assert_removal_matches_reference(spark, rows, 100, max_anchor_stretches=2)
    assert len(joined_rows) == 3
    assert sum(output_count for _, output_count in joined_rows) < 30 * len(rows)


def test_exact_copies_and_multiple_repeats_per_segment_do_not_cause_join_fan_out(
    spark, joined_rows
):
    text = generate_sentence("whole", 60)[:200]
    excerpts = [text[start : start + 100] for start in range(0, 100, 2)]
    copies = [generate_sentence("copied", 60)[:100]] * 40
    assert_removal_matches_reference(
        spark, list(enumerate([text, *excerpts, *copies])), 100
    )
    [(input_count, output_count)] = joined_rows
    assert output_count <= input_count < len(excerpts) + len(copies)


def test_flags_shared_passage_over_fifty_words_below_removal_threshold(spark, tmp_path):
    over_limit = generate_sentence("over", 51)
    at_limit = generate_sentence("fifty", 50)
    rows = enumerate(
        [
            f"W {over_limit} X",
            f"Y {over_limit} Z",
            f"W {at_limit} X",
            f"Y {at_limit} Z",
            generate_sentence(0, 900),
            "r" * 401,
            None,
        ]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_substrings(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "has_repeats"
    )
    unflagged_rows = [(doc_id, 0, False) for doc_id in (2, 3, 4, 6)]
    assert_rows_equal(
        result_df, [(0, 0, True), (1, 0, True), (5, 401, True), *unflagged_rows]
    )


def test_passages_match_whole_words_ignore_spacing_and_respect_document_boundaries(
    spark,
):
    passage = f"é{generate_sentence('passage', 51)}é"
    long_text_words = generate_sentence("long", 66_000).split()
    parts = passage.split(" ", 25)
    texts = [
        *(
            None,
            "",
            " \n",
            passage,
            f"X{passage}",
            f"{passage}X",
            " ".join(parts[:-1]),
            parts[-1],
        ),
        "\t" + passage.replace(" ", " \r\n\v\f") + "\n",
        passage.replace(" ", "\xa0", 1),
        *("a " * 51, "b " * 52, "na " * 3000),
        " ".join(long_text_words + long_text_words[65_534:65_588]),
        *(
            generate_sentence("cut", 200),
            generate_sentence("cut", 200),
            generate_sentence("cut", 51),
        ),
    ]
    assert_passages_match_reference(
        spark, [*enumerate(texts), *[(None, generate_sentence("twice", 51))] * 2], 51
    )


def test_passages_match_reference_with_skewed_anchors(spark):
    rng = Random(0)
    shared_words = generate_sentence("shared", 50).split()

    def generate_noise():
        return rng.choices(["a", "bb"], k=rng.randint(0, 25))

    texts = [
        generate_noise()
        + shared_words[rng.randint(0, 20) : rng.randint(30, 50)]
        + generate_noise()
        for _ in range(80)
    ]
    assert_passages_match_reference(
        spark, list(enumerate(map(" ".join, texts))), 24, max_anchor_stretches=2
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference(spark, small_dir):
    rows = sample(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            bool(removed_spans or passages),
        )
        for (doc_id, size, removed_spans, remaining_bytes), passages in zip(
            reference_substring_removal(rows, 400),
            reference_duplicate_passages(rows, 51),
            strict=True,
        )
    ]
    assert_rows_equal(repeated_substrings(spark, small_dir), expected)
