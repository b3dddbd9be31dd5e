"""Tests for benchmark decontamination, comparing the Hamming index and matches with brute-force search."""

import math
import re
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallylake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)
from tallylake.llm.queries import benchmark_contamination
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    benchmark,
    documents,
    generate_words,
    sample,
    generate_sentence,
)

SPARK_HASH_SEED = 42


def reference_simhash(words):
    hashes = [xxh64_intdigest(word.encode(), seed=SPARK_HASH_SEED) for word in words]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_matches(rows, items, radius=64):
    """Yield each document-item pair's maximum similarity over windows within the Hamming radius, if at least 0.8."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def build_shingles(words):
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    items = [
        (item_id, words, build_shingles(words))
        for item_id, text in items
        if len(words := tokenize(text)) >= 5
    ]
    shingle_counts = Counter(
        shingle for *_, item_shingles in items for shingle in item_shingles
    )
    idf_weights = {
        shingle: round(1000 * math.log1p(len(items) / count))
        for shingle, count in shingle_counts.items()
    }
    for doc_id, text in rows:
        doc_shingles = build_shingles(words := tokenize(text))
        for item_id, item_words, item_shingles in (
            entry for entry in items if entry[2] & doc_shingles
        ):
            windows = (
                words[n : n + len(item_words)]
                for n in range(max(0, len(words) - len(item_words)) + 1)
            )
            candidates = (
                window
                for window in windows
                if (
                    reference_simhash(window) ^ reference_simhash(item_words)
                ).bit_count()
                <= radius
            )
            max_overlap = max(
                (
                    sum(map(idf_weights.get, item_shingles & build_shingles(window)))
                    for window in candidates
                ),
                default=0,
            )
            if (
                similarity := max_overlap / sum(map(idf_weights.get, item_shingles))
            ) >= 0.8:
                yield doc_id, item_id, similarity


def collect_matches(df):
    return [
        (row.doc_id, match.item_id, match.similarity)
        for row in df.collect()
        for match in row.matches
    ]


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (14, 5)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for item in items
        for num_flips in range(18)
    ]

    def create_fingerprint_df(values, schema):
        return spark.createDataFrame(
            [(n, 9, value - 2**63) for n, value in enumerate(values)], schema
        )

    result_df = join_within_hamming_radius(
        create_fingerprint_df(windows, "window int, size int, fingerprint long"),
        create_fingerprint_df(items, "item int, size int, item_fingerprint long"),
        radius,
        blocks,
    )
    expected = [
        (w, i)
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
        if (a ^ b).bit_count() <= radius
    ]
    assert_rows_equal(result_df.select("window", "item"), expected)


def test_edited_and_truncated_passages_match_brute_force_search(spark, either_join):
    rng = Random(0)
    template = generate_words("template", 12)
    items = [
        (n, " ".join(template * (n % 2) + generate_words(n, rng.randint(5, 90))))
        for n in range(12)
    ]
    rows = []
    for n in range(90):
        words = [word for word in items[n % 12][1].split() if rng.random() > 0.01][
            rng.choice([0, 0, 2, 9]) :
        ]
        words = [word if rng.random() > 0.01 else "edited" for word in words]
        prefix, suffix = (
            generate_words((n, side), rng.choice([0, 1, 30])) for side in "ab"
        )
        rows.append((n, " ".join([*prefix, *words, *suffix])))
    expected = list(reference_matches(rows, items, OverlapConfig().radius))
    assert 30 < len(expected) < 85
    assert len(expected) >= 0.95 * len(list(reference_matches(rows, items)))
    assert_rows_equal(
        collect_matches(
            find_contamination(documents(spark, rows), benchmark(spark, items))
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark):
    item_text = generate_sentence("item", 30)
    boundary_words = generate_words("edge", 54)
    items_df = benchmark(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (2, None),
            (3, "too short"),
            (4, " ".join(boundary_words)),
        ],
    )
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "too short"),
        (3, " ".join(reversed(item_text.split()))),
        (4, " ".join(boundary_words[:43])),
    ]
    contaminated_rows = [
        (None, item_text.upper().replace(" ", ",\n")),
        *[(6, f"{item_text} {item_text}")] * 2,
        (7, " ".join(boundary_words[:44])),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *contaminated_rows,
            (8, f"{generate_sentence('long', 200_000)} {item_text}"),
        ],
    )

    result_rows = find_contamination(docs_df, items_df).collect()
    assert Counter(row.doc_id for row in result_rows if row.contaminated) == {
        None: 1,
        6: 2,
        7: 1,
        8: 1,
    }
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in result_rows}
    assert matches[0] == [] and matches[7] == [(4, 0.8, 0)]
    assert matches[6] == [(None, 1.0, 0), (1, 1.0, 0)] and matches[8] == [
        (None, 1.0, 200_000),
        (1, 1.0, 200_000),
    ]
    assert_rows_equal(
        drop_contaminated(docs_df, items_df), documents(spark, clean_rows)
    )


def test_radius_limits_candidate_windows(spark):
    words = generate_words("item", 60)
    docs_df = documents(spark, [(1, " ".join(words)), (2, " ".join(words[:-6]))])
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, " ".join(words))]), OverlapConfig(radius=0)
    )
    assert collect_matches(result_df) == [(1, 1, 1.0)]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, generate_sentence(1, 9))])
    items_df = benchmark(spark, [(1, generate_sentence(1, 9))])
    assert find_contamination(documents(spark, []), items_df).isEmpty()
    assert_rows_equal(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)


def test_sample_documents_match_reference(spark, medium_dir):
    rows = sample(medium_dir, "documents", "doc_id", "text")
    items = sample(medium_dir, "benchmark", "item_id", "text")
    match_counts = Counter(doc_id for doc_id, *_ in reference_matches(rows, items))
    result_df = benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert match_counts
    assert_rows_equal(
        result_df,
        [(doc_id, doc_id in match_counts, match_counts[doc_id]) for doc_id, _ in rows],
    )
