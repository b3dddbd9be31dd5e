"""Language identification for mixed-language text.

A word's script narrows the candidates to the languages that used it in training. Among those, naive Bayes
scores the word on its character unigrams and trigrams. Viterbi decoding with a language switch penalty then
segments the text into spans, and the document is assigned the language with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import map_texts, slice_batches
from tallylake.llm.frames import text_or_empty
from tallylake.llm.scripts import FEATURE_BITS, NUM_SCRIPTS, ScriptWords
from tallylake.llm.viterbi import decode_spans

UNDETERMINED = "und"

_FEATURES = 1 << FEATURE_BITS
_SLICE_BYTES = 1 << 20
_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.01
_POINTS_PER_NAT = 100
_MAX_WORD_NATS = 8
_WRONG_SCRIPT_NATS = 100
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature log probabilities and scripts for each language, sorted by language name."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each language's log likelihood per word, relative to the best, in hundredths of a nat.

        The penalty per word is capped, so a name or a typo cannot force a language switch. A word in a
        script that no language uses is scored on its character n-grams alone.
        """
        word_offsets = np.cumsum(words.lengths) - words.lengths
        ngrams = [ngram.astype(np.intp) for ngram in words.features]
        scores = np.stack(
            [
                np.add.reduceat(sum(map(row.take, ngrams)), word_offsets)
                for row in self.weights
            ]
        ) / len(ngrams)
        wrong_script = (~self.writes & self.writes.any(axis=0)).take(
            words.scripts, axis=1
        )
        scores[wrong_script] = -np.inf
        scores = np.where(
            wrong_script,
            -_WRONG_SCRIPT_NATS,
            np.maximum(scores - scores.max(axis=0), -_MAX_WORD_NATS),
        )
        return np.rint(scores * _POINTS_PER_NAT).astype(np.int32)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full text of every row that has a language label and at least one letter.

    Counts are aggregated in Spark. The model takes 1 MB per language regardless of corpus size. More
    than `max_languages` distinct labels raises `ValueError`, since that suggests the wrong column.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    counts = labelled.where(F.col("lang").isNotNull()).mapInArrow(
        _count_features, "lang string, slot long, count long"
    )
    counts = (
        counts.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
    )
    counts = counts.agg(F.collect_list(F.struct("slot", "count")).alias("counts"))
    table = counts.orderBy("lang").limit(max_languages + 1).toArrow()
    if table.num_rows > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")

    totals = np.zeros((table.num_rows, _FEATURES + NUM_SCRIPTS), np.float32)
    for row, sparse_counts in zip(totals, table["counts"], strict=True):
        slots, slot_counts = sparse_counts.values.flatten()
        row[slots.to_numpy()] = slot_counts.to_numpy()
    feature_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(totals, [_FEATURES], axis=1)
    )
    weights = np.log((1 - _UNSEEN_SHARE) * feature_probs + _UNSEEN_SHARE / _FEATURES)
    return LanguageModel(
        tuple(table["lang"].to_pylist()), weights, script_probs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `lang_pred`, `score` and `spans` for each input row, without a shuffle.

    A span has a `start` and exclusive `end` in code points and a `lang`; each language switch costs
    `switch_penalty` nats. `score` is the fraction of letters in spans of `lang_pred`, weighted by that
    language's probability for each span. Ties go to the first language by name.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no
    languages. Texts are never truncated. Results depend only on the text, so ids may be null or
    duplicated, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * _POINTS_PER_NAT)
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    predictions = map_texts(
        texts,
        lambda batch: _label(batch, broadcast_model.value, penalty),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return predictions.withColumnRenamed("id", id_column)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature and script counts per batch and language. Script slots follow the feature slots."""
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_FEATURES + NUM_SCRIPTS, np.int64)
            for batch_slice in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))], _SLICE_BYTES
            ):
                words = ScriptWords.of(batch_slice["text"])
                counts[:_FEATURES] += np.bincount(
                    np.concatenate(words.features), minlength=_FEATURES
                )
                counts[_FEATURES:] += np.bincount(
                    words.scripts, words.lengths, NUM_SCRIPTS
                ).astype(np.int64)
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "count": counts[slots],
                }
            )


def _label(texts: pa.Array, model: LanguageModel, penalty: int) -> tuple:
    words = ScriptWords.of(texts)
    if not model.languages or not len(words.starts):
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    scores = model.word_scores(words)
    first_words, labels = decode_spans(scores, words.bounds, penalty)
    last_words = np.append(first_words[1:], len(words.starts)) - 1
    span_bounds = np.searchsorted(first_words, words.bounds)

    span_scores = (
        np.add.reduceat(scores, first_words, axis=1, dtype=np.int64) / _POINTS_PER_NAT
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[labels, np.arange(len(first_words))] / likelihoods.sum(
        axis=0
    )
    span_letter_counts = np.add.reduceat(words.lengths, first_words)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    text_lang_indices = np.repeat(np.arange(len(texts)), np.diff(span_bounds)), labels
    np.add.at(letter_counts, text_lang_indices, span_letter_counts)
    np.add.at(weighted_counts, text_lang_indices, span_letter_counts * confidence)

    language_names = pa.array([*model.languages, UNDETERMINED])
    best_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    offsets = (
        offset.astype(np.int32)
        for offset in (
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
        )
    )
    spans = pa.StructArray.from_arrays(
        [*offsets, language_names.take(labels)], ["start", "end", "lang"]
    )
    return (
        language_names.take(
            np.where(total_letters > 0, best_labels, len(model.languages))
        ),
        weighted_counts[np.arange(len(texts)), best_labels]
        / np.maximum(total_letters, 1),
        pa.ListArray.from_arrays(span_bounds, spans),
    )
