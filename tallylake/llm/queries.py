"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.decontamination import find_contamination
from tallylake.llm.extraction import default_block_tree, extract_main_text
from tallylake.llm.language import fit_language_model, identify_languages
from tallylake.llm.line_quality import evaluate_documents
from tallylake.llm.near_duplicates import find_duplicate_clusters
from tallylake.llm.packing import pack_documents
from tallylake.llm.pii import default_pii_model, find_pii
from tallylake.llm.pii_candidates import CERTAIN_GENERATORS, KINDS
from tallylake.llm.sketches import SimilarityConfig
from tallylake.llm.substrings import remove_duplicate_substrings
from tallylake.llm.tokens import Vocabulary
from tallylake.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    url_host,
    url_path,
)
from tallylake.operators.joins import lookup
from tallylake.sources.tables import read_table

SEQUENCE_TOKENS = 4096

LISTED_URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that label a page as unwanted: adult content, advertising, gambling and spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=1,
        by_word=True,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on an 80% split and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        word_vocabulary(tokenizer_dir),
        SEQUENCE_TOKENS,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: per-kind counts and a digest of `certain` spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span["kind"]),
                span["start"],
                label.alias("label"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(
        read_table(spark, data_dir, "documents"), default_pii_model(spark)
    ).select(
        "doc_id",
        *(count_spans(generator.kind) for generator in CERTAIN_GENERATORS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for each document, using `source` as the host."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining text.

    `has_repeats` is true if it contains such a substring, or a duplicate passage of over 50 words of any byte length.
    """
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        ((F.size("removed") > 0) | (F.size("passages") > 0)).alias("has_repeats"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text, with its length in code points."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"), default_block_tree(spark)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose 3-word shingles have a Jaccard similarity of at least 0.85."""
    return find_duplicate_clusters(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and maximum similarity."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's `url` with an `unwanted` label, which is null if unknown.

    A page's path ends in its document id, as in `/en/4033.html`. The page is unwanted if that document
    is labelled toxic or low quality, or if its hostname contains a word from `UNWANTED_HOST_WORDS`.
    """
    url = F.col("url")
    doc_id = F.regexp_extract(
        url_path(url), r"/([0-9]++)(?:\.[A-Za-z]++|/)?\z", 1
    ).try_cast("long")
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.expr("toxic = 1 OR quality = 0")).alias("bad")
    )
    has_unwanted_host = F.arrays_overlap(
        F.split(url_host(url), "[^a-z]+"), F.lit(list(UNWANTED_HOST_WORDS))
    )
    labelled_pages = lookup(
        pages.select(url, doc_id.alias("doc_id")), doc_labels, ["doc_id"]
    )
    return labelled_pages.select(
        url, F.when(has_unwanted_host, True).otherwise(F.col("bad")).alias("unwanted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `LISTED_URL_RULES`, falling back to rules mined from `label_urls`."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        mine_rules(label_urls(pages, read_table(spark, data_dir, "labels"))),
        LISTED_URL_RULES,
    )
