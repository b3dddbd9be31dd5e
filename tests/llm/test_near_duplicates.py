"""Tests for near-duplicate detection: MinHash accuracy, and clustering against an all-pairs reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tallylake.llm.queries import near_duplicate_classes
from tallylake.llm.sketches import SimilarityConfig, shingle_hashes, sketch
from tallylake.llm.sql import NEAR_DUPLICATE_CLUSTERS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, generate_words, generate_sentence


class SingleBandMinHash(SimilarityConfig):
    """Use one LSH band of one hash, so most overlapping texts share a bucket and no other band can recover a missed pair."""

    def banding(self):
        return 1, 1


def reference_clusters(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(1, len(words) - shingle_size + 1))
        } - {()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize(("common", "own"), [(1, 0), (1, 1), (12, 4), (3000, 500)])
def test_signatures_are_dense_and_estimate_jaccard_similarity(common, own):
    texts = [
        f"{generate_sentence(n, common)} {generate_sentence((n, side), own)}"
        for n in range(40)
        for side in "ab"
    ]
    signatures = sketch(shingle_hashes(pa.array(texts), 1), 256)
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - common / (
        common + 2 * own
    )
    assert signatures.max() < np.iinfo(np.uint64).max
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.12


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.99, 1])
def test_banding_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = SimilarityConfig(threshold=threshold).banding()
    assert (
        num_bands * rows_per_band <= 256
        and (1 - threshold**rows_per_band) ** num_bands <= 1e-6
    )


def test_clusters_match_reference_for_chains_large_clusters_and_shared_passages(
    spark, either_join
):
    rng = Random(0)
    base = generate_words("base", 120)
    chain = generate_words("chain", 400)
    texts = [" ".join(chain[start : start + 102]) for start in range(0, 200, 8)]
    texts += [
        " ".join(word if rng.random() > 0.02 else f"edit{n}" for word in base)
        for n in range(120)
    ]
    texts += [
        f"{generate_sentence('passage', 150)} {generate_sentence(n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    texts += [
        generate_sentence("edge", 22),
        generate_sentence("edge", 19),
        generate_sentence("apart", 21),
        generate_sentence("apart", 18),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += [generate_sentence("long", 60_000), generate_sentence("long", 55_000)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    assert_rows_equal(
        find_duplicate_clusters(documents(spark, rows), SimilarityConfig(3, 0.85)),
        reference_clusters(rows, 3, 85),
    )


def test_rare_shingles_recover_pairs_missed_by_pivots(spark):
    words = generate_words("pool", 400)
    min_hash_word = words[sketch(shingle_hashes(pa.array(words), 1), 1).argmin()]
    rng = Random(1)
    starts = rng.choices(range(380), k=150)
    rows = list(
        enumerate(
            " ".join([min_hash_word, *words[start : start + rng.randint(14, 20)]])
            for start in starts
        )
    )
    expected = reference_clusters(rows, 1, 80)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 130
    assert_rows_equal(
        find_duplicate_clusters(
            documents(spark, rows), SingleBandMinHash(1, 0.8, coordinates=1)
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    a, b, c = (generate_sentence(seed, 80) for seed in "abc")
    expected_rows = [
        (2, a, "en"),
        (5, b),
        (None, c),
        (7, None),
        (8, None),
        (9, ""),
        (2, generate_sentence("d", 80)),
    ]
    docs_df = documents(
        spark, [*expected_rows, (3, f"{a} more"), (None, a), (5, b), (None, c)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df, documents(spark, expected_rows))
    assert (
        drop_near_duplicates(
            documents(spark, [(1, a, "en"), (1, a, "de"), (1, f"{a} more")])
        ).count()
        == 1
    )


def test_empty_input(spark):
    assert find_duplicate_clusters(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, medium_dir), NEAR_DUPLICATE_CLUSTERS, medium_dir
    )
