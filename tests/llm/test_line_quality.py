"""Tests for quality rules: metric parity with a pure-Python reference and per-host boilerplate detection."""

import re
from collections import Counter

from tallylake.llm.line_quality import QualityRules, clean_documents, evaluate_documents
from tallylake.llm.queries import document_quality
from tallylake.llm.sql import DOCUMENT_VERDICTS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, sample, generate_sentence

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    half_repeated_text = f"{generate_sentence(1, 15)} {generate_sentence(2, 30)} {generate_sentence(1, 15)}"
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "é\u00a0😀 <#>\x1f\r\nx\nx\nx \n\x00",
    ]
    texts += [
        half_repeated_text,
        f"{generate_sentence(1, 15)} {generate_sentence(2, 29)} {generate_sentence(1, 15)}",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_sentence(3, 49),
                generate_sentence(3, 50),
                generate_sentence(4, 400_000),
            ]
        ),
        (None, half_repeated_text),
        (None, half_repeated_text),
    ]
    assert_rows_equal(
        evaluate_documents(documents(spark, rows)).select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )


def test_boilerplate_is_counted_per_host_and_distinct_document(spark, either_join):
    rules = QualityRules(max_line_documents=2, min_words=3)
    rows = [
        (1, "Page 1 footer\nown words one\n\npage 1 footer\nand three more", None, "a"),
        (2, "own words two\nPAGE  2 footer ", None, "a"),
        (3, "too few\npage 3 footer", None, "a"),
        *[(4, "copied three times\npage 4 footer", None, "b")] * 3,
        (5, "just at the limit\npage 5 footer", None, "b"),
        *(
            (None, f"{word} without a host\nshared", None, None)
            for word in ("x", "y", "z")
        ),
        (9, None, None, "a"),
    ]
    docs_df = documents(spark, rows)
    result_df = evaluate_documents(docs_df, rules).select(
        "doc_id", "kept", "n_boilerplate_lines", "n_boilerplate_words"
    )
    assert_rows_equal(
        result_df,
        [
            (1, True, 2, 6),
            (2, True, 1, 3),
            (3, False, 1, 3),
            (5, True, 0, 0),
            (9, False, 0, 0),
        ]
        + [(4, True, 0, 0), (None, True, 1, 1)] * 3,
    )
    cleaned_df = clean_documents(docs_df, rules)
    expected_rows = [
        (1, "own words one\n\nand three more", None, "a"),
        (2, "own words two", None, "a"),
        *rows[3:7],
    ]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        cleaned_df,
        documents(
            spark,
            [*expected_rows, *((None, f"{word} without a host") for word in "xyz")],
        ),
    )


def test_boilerplate_must_exceed_max_line_share_per_host(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_sentence(n, 60) + "\nshared line" * (n < 10), None, "a")
            for n in range(40)
        ],
    )
    for max_share, expected_count in [(0.25, 0), (0.24, 10)]:
        result_df = evaluate_documents(docs_df, QualityRules(max_line_share=max_share))
        assert result_df.where("n_boilerplate_lines > 0").count() == expected_count


def test_handles_empty_tables(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_and_sql(spark, medium_dir):
    result_df = document_quality(spark, medium_dir)
    rows = sample(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        result_df.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert_matches_sql(result_df, DOCUMENT_VERDICTS, medium_dir)
