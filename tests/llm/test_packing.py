"""Tests for sequence packing: exact token ID round trips, and genetic search against a best-fit baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallylake.llm.grouping import Island
from tallylake.llm.packing import GeneticSearchConfig, build_sequences, pack_documents
from tallylake.llm.queries import packed_sequences, word_vocabulary
from tallylake.llm.tokens import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, sample, generate_sentence

# Best-fit decreasing needs 11 bins of capacity 100 for these lengths; the optimum is 9.
ADVERSARIAL_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def reference_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                np.array(chunk, "<u4")
            ), tuple(chunk)


def get_bin_loads(chunks):
    loads = Counter()
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    return loads


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_preserve_tokens_of_edge_case_rows(spark, by_word):
    texts = [
        None,
        "",
        " \n",
        "a " * 15,
        "a " * 16,
        "It's 42!! ΟΔΟΣ e\u0301 \u0301x İ\u00a0😀\x00",
    ]
    texts += ["x<|endoftext|> ~ y~", "z" * 5000, generate_sentence(1, 3000)]
    rows = [*enumerate(texts), (None, "no id"), (20, "twice"), (20, "twice")]
    vocabulary = Vocabulary(word_vocabulary().path, 1, by_word)
    packed_df = pack_documents(
        documents(spark, rows),
        vocabulary,
        16,
        GeneticSearchConfig(shard_pieces=6),
        with_ids=True,
    )
    chunks = packed_df.collect()
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}

    actual = [
        (*row[:5], tuple(sequences[row.sequence_id].ids[row.offset :][: row.length]))
        for row in chunks
    ]
    assert Counter(actual) == Counter(reference_chunks(rows, vocabulary, 16))
    assert all(row.offset in sequences[row.sequence_id].offsets for row in chunks)
    assert max(get_bin_loads(chunks).values()) == 16


def test_crossover_always_produces_valid_packing():
    rng = np.random.default_rng(0)
    island = Island(rng.integers(1, 100, 200), 100, rng)
    assignment = island.evolve([], size=1, generations=0)[0]
    donor = np.arange(200)
    for _ in range(50):
        assignment, donor = island.cross(donor, assignment), assignment
        loads = np.bincount(assignment, island.lengths)
        assert len(assignment) == 200 and loads.min() > 0 and loads.max() <= 100


def test_genetic_search_beats_best_fit_and_is_deterministic(spark):
    island = Island(np.array(ADVERSARIAL_LENGTHS), 100, np.random.default_rng(0))
    assert island.cost(island.evolve([], size=1, generations=0)[0])[0] == 11
    docs_df = documents(
        spark, enumerate("a " * (length - 1) for length in ADVERSARIAL_LENGTHS)
    )
    first_run, second_run = (
        pack_documents(
            docs_df, word_vocabulary(), 100, GeneticSearchConfig(generations=20)
        ).collect()
        for _ in range(2)
    )
    assert list(get_bin_loads(first_run).values()) == [100] * 9
    assert_rows_equal(first_run, second_run)


def test_search_runs_all_epochs_when_optimality_cannot_be_proven(spark):
    chunks = pack_documents(
        documents(spark, enumerate(["a " * 39] * 10)), word_vocabulary(), 100
    ).collect()
    assert list(get_bin_loads(chunks).values()) == [80] * 5


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), word_vocabulary(), 8).isEmpty()


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, small_dir):
    result_df = packed_sequences(spark, small_dir)
    expected = reference_chunks(
        sample(small_dir, "documents", "doc_id", "text"), word_vocabulary(), 4096
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert_rows_equal(
        result_df.drop("sequence_id", "offset"), [row[:5] for row in expected]
    )
    loads = get_bin_loads(result_df.collect())
    assert max(loads.values()) <= 4096 and len(loads) == math.ceil(loads.total() / 4096)
