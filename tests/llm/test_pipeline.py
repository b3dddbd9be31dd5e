"""End-to-end tests for the corpus pipeline. All PII in this file is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import benchmark, documents, generate_sentence

BENCHMARK_ITEM = generate_sentence("item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    clean_texts = {n: generate_sentence(n, 80) for n in range(8)}
    rows = [
        *(
            (n, f"{text}\nAll rights reserved.", "en", "site")
            for n, text in clean_texts.items()
        ),
        *enumerate([None, "", "too short", "spam and eggs " * 40], start=10),
        *enumerate([clean_texts[0], f"{clean_texts[1]} and more"], start=20),
        (30, f"{generate_sentence(30, 60)} {BENCHMARK_ITEM}"),
        *[(40, f"{generate_sentence(40, 60)} kim@example.org")] * 2,
        (None, generate_sentence("long", 30_000)),
    ]
    docs_df = original_df = documents(spark, rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
        assert docs_df.dtypes == original_df.dtypes
        assert docs_df.where(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    assert dropped_ids == [[10, 11, 12, 13], [20, 21, 40], [30], []]

    expected_texts = clean_texts | {
        40: f"{generate_sentence(40, 60)} [EMAIL]",
        None: generate_sentence("long", 30_000),
    }
    assert dict(collect_rows(docs_df.select("doc_id", "text"))) == expected_texts
    chunks = corpus_pipeline.pack(spark, docs_df, folder).collect()
    assert {row.doc_id for row in chunks} == expected_texts.keys()
    assert {row.doc_id for row in chunks if row.piece > 0} == {None}


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
