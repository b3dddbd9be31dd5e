"""Tests for the helpers shared by the corpus operators."""

import operator
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tallylake.llm.batches import TokenizedTexts, slice_batches
from tallylake.llm.frames import (
    BROADCAST_ROWS_CONFIG_KEY,
    bloom_join,
    join_index,
    prefix_scan,
    sieve,
)
from tallylake.llm.trees import predict, read_tree
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows


def test_prefix_scan_is_correct_across_chunk_boundaries(spark):
    arrays = [
        [(7 * n) % 11 for n in range(size)] for size in (0, 1, 126, 127, 128, 129, 700)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    result_df = df.select(
        prefix_scan(F.col("values"), operator.add),
        prefix_scan(F.col("values"), F.greatest),
    )
    assert collect_rows(result_df) == [
        ([*accumulate([0, *values])], [*accumulate([0, *values], max)])
        for values in arrays
    ]


def test_join_index_broadcasts_only_within_row_limit(spark, configure):
    configure(
        {BROADCAST_ROWS_CONFIG_KEY: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for num_rows, expect_shuffle in [(0, False), (5, False), (6, True)]:
        joined_df = join_index(spark.range(10), spark.range(num_rows), ["id"])
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == expect_shuffle
        assert_rows_equal(joined_df, [(n,) for n in range(num_rows)])


@pytest.mark.parametrize(
    ("filter_words", "suspects"),
    [(1 << 18, 1000), (1, 5000)],
    ids=["roomy", "saturated"],
)
def test_bloom_filter_prunes_join_input_without_losing_rows(
    spark, monkeypatch, filter_words, suspects
):
    monkeypatch.setattr("tallylake.llm.frames._FILTER_WORDS", filter_words)
    left_df = spark.range(5000)
    right_df = spark.range(0, 5000, 5).withColumn("found", F.lit(True))
    assert [split_df.count() for split_df in sieve(left_df, right_df, ["id"])] == [
        suspects,
        5000 - suspects,
    ]
    assert_rows_equal(
        bloom_join(left_df, right_df, ["id"], "left"),
        [(n, n % 5 == 0 or None) for n in range(5000)],
    )


def test_slice_batches_preserves_rows_and_limits_size():
    texts = ["", "a" * 50, "b", "c" * 9, "", "d" * 10, "e" * 3]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=10)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[1:])) <= 10 for batch in batches)


def test_tokenizes_sliced_array_with_correct_offsets():
    tokens = TokenizedTexts.of(
        pa.array(["skipped", " a\x0bb  a ", "", "c\u00a0d\x1fe\x00"]).slice(1)
    )
    assert [tokens.vocabulary[code] for code in tokens.codes] == [
        "a",
        "b",
        "a",
        "c\u00a0d\x1fe\x00",
    ]
    assert tokens.bounds.tolist() == [0, 3, 3, 4]
    assert tokens.remaining().tolist() == [3, 2, 1, 1]


def test_compiled_tree_matches_model_predictions(spark):
    feature_values = F.array(F.col("id") % 7 / 1e5, -F.col("id") % 5)
    train_df = spark.range(200).select(
        feature_values.alias("values"), F.sin("id").alias("label")
    )
    train_df = train_df.withColumn("features", array_to_vector("values"))
    model = DecisionTreeRegressor(maxDepth=4).fit(train_df)
    compiled_prediction = predict(read_tree(model), F.col("values").getItem)
    assert (
        model.transform(train_df)
        .where(F.col("prediction") != compiled_prediction)
        .isEmpty()
    )
