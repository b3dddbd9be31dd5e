"""PII detection and redaction by candidate generation and gradient boosting, using only built-in Spark functions.

High-recall patterns generate candidate spans, which may overlap. Email addresses, IPv4 addresses, card numbers
and international phone numbers that pass format validation are marked certain. All other candidates are scored
by gradient-boosted trees on format and context features, and kept if they meet their kind's calibrated threshold.

The trees are compiled into a column expression, so a corpus is processed row by row without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.frames import let, prefix_scan, text_or_empty
from tallylake.llm.pii_candidates import (
    CERTAIN_GENERATORS,
    AMBIGUOUS_GENERATORS,
    CandidateGenerator,
    features,
    find_candidates,
)
from tallylake.llm.pii_examples import generate_labelled_sentences
from tallylake.llm.trees import Tree, predict, read_tree
from tallylake.sources.scratch import materialize

_CALIBRATION_FOLDS = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted trees with their weights, and the probability threshold for redacting each kind of PII."""

    trees: tuple[tuple[float, Tree], ...]
    thresholds: Mapping[str, float]

    def probability(self, feature_values: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""
        margin = reduce(
            operator.add,
            (
                weight * predict(tree, feature_values.getItem)
                for weight, tree in self.trees
            ),
        )
        return 1 / (1 + F.exp(-2 * margin))

    def threshold(self, kind: Column) -> Column:
        """Return the threshold for `kind`, or 0.5 if the labels had no positive example of that kind."""
        return F.coalesce(
            *(F.when(kind == name, cutoff) for name, cutoff in self.thresholds.items()),
            F.lit(0.5),
        )


def fit_pii_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 16,
    max_depth: int = 5,
    recall_weight: float = 2.0,
) -> PiiModel:
    """Train a model on rows of `text` and `spans`, which give the `kind`, `start` and `end` of all PII in the text.

    A candidate is positive if it lies within a labelled span of the same kind. At most `max_examples`
    candidates are sampled by hash. Those from three quarters of the texts train the trees. The rest are held out
    to pick each kind's threshold by best F-score, with recall `recall_weight` times as important as precision.
    """
    candidate = F.col("candidate")
    same_kind_spans = F.filter("spans", lambda span: span["kind"] == candidate["kind"])
    is_positive = F.exists(
        same_kind_spans,
        lambda span: (span["start"] <= candidate["start"])
        & (candidate["end"] <= span["end"]),
    )
    examples = labelled.select(
        "text",
        "spans",
        F.explode(_find_ambiguous_candidates(text_or_empty("text"))).alias("candidate"),
    ).select(
        F.xxhash64("text").alias("draw"),
        candidate["kind"].alias("kind"),
        features(candidate).alias("values"),
        F.coalesce(is_positive, F.lit(False)).cast("int").alias("label"),
    )
    examples = materialize(examples.orderBy("draw", "values").limit(max_examples))
    is_holdout = F.pmod("draw", F.lit(_CALIBRATION_FOLDS)) == 0
    training = examples.where(~is_holdout).select(
        "label", array_to_vector("values").alias("features")
    )
    if training.isEmpty():
        raise ValueError("the labelled texts hold no candidate to learn from")

    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, minInstancesPerNode=3, seed=0
    ).fit(training)
    weighted_trees = tuple(
        zip(gbt_model.treeWeights, map(read_tree, gbt_model.trees), strict=True)
    )
    scored = examples.where(is_holdout).withColumn(
        "score", let(F.col("values"), PiiModel(weighted_trees, {}).probability)
    )
    return PiiModel(weighted_trees, calibrate_thresholds(scored, recall_weight))


def calibrate_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the `score` threshold per `kind` with the best F-score on `label`, set midway to the next lower score."""
    score_counts = scored.groupBy("kind", "score").agg(
        F.sum("label").alias("right"), F.count("*").alias("all")
    )
    kind_window = Window.partitionBy("kind")
    score_window = kind_window.orderBy(F.desc("score"))
    true_pos = F.sum("right").over(score_window)
    predicted_pos = F.sum("all").over(score_window)
    actual_pos = F.sum("right").over(kind_window)
    thresholds = score_counts.select(
        "kind",
        (true_pos / (recall_weight**2 * actual_pos + predicted_pos)).alias("merit"),
        ((F.col("score") + F.lead("score", default=0.0).over(score_window)) / 2).alias(
            "cut"
        ),
    )
    best_thresholds = (
        thresholds.where(F.col("merit") > 0)
        .groupBy("kind")
        .agg(F.max(F.struct("merit", "cut"))["cut"])
    )
    return dict(sorted(best_thresholds.collect()))


@lru_cache(maxsize=1)
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Return the model trained on the built-in sentences, fitted once per session."""
    return fit_pii_model(generate_labelled_sentences(spark))


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and PII `spans`, sorted by start offset, for each input row.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `score` and a `certain` flag.
    Spans marked `certain` are always kept. Any other span is dropped if a kept span contains it; ties
    between identical ranges are broken by highest score, then by kind name. Null or empty texts have no
    spans, and texts are never truncated. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored.
    """
    return docs.select(
        id_column, _detect_spans(text_or_empty(text_column), model).alias("spans")
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Return all rows with each span from `find_pii` replaced by a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the kind of the first span. Null text stays null, and
    other columns are unchanged.
    """
    text = F.col(text_column)

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _replace(text, spans)).otherwise(text)

    return docs.withColumn(
        text_column, let(_detect_spans(text_or_empty(text_column), model), redact)
    )


def _find_ambiguous_candidates(text: Column) -> Column:
    return F.concat(
        *(find_candidates(text, generator) for generator in AMBIGUOUS_GENERATORS)
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def build_span(candidate: Column, score: Column, certain: bool) -> Column:
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*fields, score.alias("score"), F.lit(certain).alias("certain"))

    def find_valid_candidates(generator: CandidateGenerator) -> Column:
        return F.filter(
            find_candidates(text, generator),
            lambda candidate: generator.check(candidate["value"]),
        )

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["score"],
            span.alias("span"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: x["certain"] | (x["end"] > max_ends[i])
            ),
        )

    certain = F.transform(
        F.concat(*map(find_valid_candidates, CERTAIN_GENERATORS)),
        lambda x: build_span(x, F.lit(1.0), certain=True),
    )
    scored = F.transform(
        _find_ambiguous_candidates(text),
        lambda x: build_span(x, let(features(x), model.probability), certain=False),
    )
    accepted = F.filter(
        scored, lambda span: span["score"] >= model.threshold(span["kind"])
    )
    return let(
        F.sort_array(F.transform(F.concat(certain, accepted), add_sort_key))["span"],
        drop_nested_spans,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], F.greatest)


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing in UTF-32 avoids scanning from the start to locate a code point."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM), F.substr(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
