"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema
and keep `n_chars` in sync with the text. See each stage's operator in `tallylake.llm` for how it
handles nulls, empty texts, ties and duplicate rows.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.line_quality import clean_documents
from tallylake.llm.near_duplicates import drop_near_duplicates
from tallylake.llm.packing import pack_documents
from tallylake.llm.pii import default_pii_model, redact_pii
from tallylake.llm.queries import SEQUENCE_TOKENS, word_vocabulary
from tallylake.llm.sketches import SimilarityConfig
from tallylake.session import get_session
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or lost too much text."""
    return _update_char_count(clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    return _update_char_count(redact_pii(docs, default_pii_model(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document chunk."""
    return pack_documents(docs, word_vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces and their places")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data).write.parquet(arguments.output)
