"""Tests for language identification: decoder parity with reference Viterbi and accuracy on held-out documents."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from tallylake.llm.language import fit_language_model, identify_languages
from tallylake.llm.queries import document_languages
from tallylake.llm.viterbi import decode_spans
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import documents, sample

ENGLISH = "the weather was warm and they thought that nothing would change while they were walking through the town"
GERMAN = "die kinder spielen zwischen den bäumen und freuen sich über das schöne wetter im frühling nicht wenig"
RUSSIAN = "погода была тёплой и дети играли между деревьями"
CHINESE = "今天天气很好孩子们在树下玩"


@pytest.fixture
def model(spark):
    texts = {
        "en": ENGLISH,
        "de": GERMAN,
        "ru": RUSSIAN,
        "zh": CHINESE,
        None: "unlabelled",
        "digits": "123",
    }
    return fit_language_model(
        documents(
            spark, [(0, text, lang) for lang, text in texts.items()] + [(1, None, "xx")]
        )
    )


@pytest.mark.parametrize(("spread", "penalty"), [(10, 12), (3, 0), (2, 400), (1, 5)])
def test_path_scores_match_reference_viterbi(spread, penalty):
    bounds = np.cumsum([0, 0, 1, 127, 128, 0, 900, 3, 249])
    scores = -np.random.default_rng(spread).integers(
        spread, size=(3, bounds[-1]), dtype=np.int32
    )
    span_starts, labels = decode_spans(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=bounds[-1]))
    for start, end in pairwise(bounds):
        best_scores = np.zeros(3)
        for step_scores in scores[:, start:end].T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        doc_path = path[start:end]
        assert (
            scores[doc_path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )
        assert start == end or start in span_starts


def test_segments_mixed_text_and_ignores_single_foreign_word(spark, model):
    mixed_text = f"😀 {ENGLISH}. {GERMAN.upper()} {GERMAN}; {RUSSIAN} {CHINESE}"
    docs_df = documents(
        spark, [(0, mixed_text), (1, f"{ENGLISH} frühling {ENGLISH}"), (2, "щхз")]
    )
    predictions = {
        row.doc_id: row for row in identify_languages(docs_df, model).collect()
    }
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in predictions[0].spans
    ] == [
        ("en", ENGLISH),
        ("de", f"{GERMAN.upper()} {GERMAN}"),
        ("ru", RUSSIAN),
        ("zh", CHINESE),
    ]
    assert predictions[0].lang_pred == "de"
    assert predictions[0].score == pytest.approx(
        2 * sum(map(str.isalpha, GERMAN)) / sum(map(str.isalpha, mixed_text))
    )
    assert [span.lang for span in predictions[1].spans] == ["en"]
    assert (predictions[2].lang_pred, predictions[2].score) == ("ru", 1.0)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("de", "en", "ru", "zh")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! \x00"),
        (None, GERMAN),
        (4, "λόγος"),
        (5, f"{ENGLISH} " * 20_000),
    ]
    predictions = (
        identify_languages(documents(spark, [*rows, rows[3]]), model)
        .drop("spans")
        .collect()
    )
    assert sorted(
        (row.doc_id or 0, row.lang_pred, round(row.score, 3)) for row in predictions
    ) == [
        (0, "de", 1.0),
        (0, "de", 1.0),
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (4, "de", 0.25),
        (5, "en", 1.0),
    ]


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    untrained_result_df = identify_languages(
        documents(spark, [(1, "a")]), fit_language_model(empty_df)
    )
    assert collect_rows(untrained_result_df) == [(1, "und", 0.0, [])]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_classifies_held_out_documents_without_shuffle(spark, medium_dir):
    true_labels = dict(sample(medium_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, medium_dir)
    predictions = result_df.collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.95
    )
    assert "Exchange" not in get_physical_plan(result_df)
