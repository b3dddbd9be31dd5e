"""Test version operators against brute-force results on both the default and hot-key code paths."""

import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.operators import sequences
from tallylake.operators.versions import (
    as_of_join,
    latest_by_key,
    rank_versions,
    build_version_history,
)
from tests.compare import assert_rows_equal
from tests.samples import create_df

SCHEMA = "key long, time long, value string"
EVENTS = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "", "Z", "a", "é"]),
    ),
    min_size=8,
)


def nulls_first(row):
    return tuple((value is not None, value) for value in row)


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0])
    ]


def generate_skewed_events(seed):
    rng = random.Random(seed)
    keys = [None] * 10 + [0] * 20 + list(range(1, 30))
    times = [None, *range(40)]
    return [
        (rng.choice(keys), rng.choice(times), rng.choice([None, "a", "b"]))
        for _ in range(300)
    ]


@pytest.fixture(params=["ordinary", "hot"])
def route(request):
    if request.param == "hot":
        request.getfixturevalue("split_hot_keys")
    return request.param


@given(rows=EVENTS, num_partitions=st.integers(1, 4))
def test_latest_by_key_keeps_max_row_regardless_of_order_or_partitioning(
    spark, rows, num_partitions
):
    latest_df = latest_by_key(
        create_df(spark, SCHEMA, rows).repartition(num_partitions), ["key"], ["time"]
    )
    assert_rows_equal(latest_df, [group[-1] for group in group_by_key(rows)])


@given(first_batch=EVENTS, second_batch=EVENTS)
def test_latest_by_key_can_be_applied_incrementally(spark, first_batch, second_batch):
    state_df = latest_by_key(create_df(spark, SCHEMA, first_batch), ["key"], ["time"])
    merged_df = latest_by_key(
        state_df.union(create_df(spark, SCHEMA, second_batch + first_batch[:3])),
        ["key"],
        ["time"],
    )
    assert_rows_equal(
        merged_df, [group[-1] for group in group_by_key(first_batch + second_batch)]
    )


def test_latest_by_key_breaks_ties_on_map_column(spark):
    events_df = spark.range(3).selectExpr(
        "1 AS key", "5 AS time", "map('n', id) AS properties"
    )
    assert [
        row.properties for row in latest_by_key(events_df, ["key"], ["time"]).collect()
    ] == [{"n": 2}]


def test_ranks_are_consecutive_for_duplicate_rows(spark, route):
    rows = generate_skewed_events(1)
    expected = [
        (*row, len(group) - index, len(group))
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_rows_equal(
        rank_versions(create_df(spark, SCHEMA, rows), ["key"], ["time"]), expected
    )


def test_version_history_has_one_interval_per_state_change(spark, route):
    rows, expected = generate_skewed_events(2), []
    for group in group_by_key(row for row in rows if row[1] is not None):
        deduplicated_rows = {row[1]: row for row in group}.values()
        state_changes = [
            next(run) for _, run in groupby(deduplicated_rows, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in state_changes[1:]] + [None]
        expected += [
            (key, value, n + 1, time, end_times[n])
            for n, (key, time, value) in enumerate(state_changes)
        ]
    assert_rows_equal(
        build_version_history(create_df(spark, SCHEMA, rows), ["key"], "time"), expected
    )


def test_as_of_join_matches_latest_version_with_unbounded_lookback(spark, route):
    events = generate_skewed_events(3)
    versions = generate_skewed_events(4)[:25]

    def get_value_as_of(key, time):
        candidates = [
            row
            for row in versions
            if None not in (key, time, *row[:2]) and row[0] == key and row[1] <= time
        ]
        return max(candidates, key=nulls_first)[2] if candidates else None

    events_df = create_df(spark, "key long, time long, own string", events)
    joined_df = as_of_join(
        events_df, create_df(spark, SCHEMA, versions), ["key"], "time"
    )
    assert_rows_equal(
        joined_df, [(*event, get_value_as_of(*event[:2])) for event in events]
    )


def test_only_hot_keys_are_split(spark, route):
    ordered = sequences.order_within_keys(
        create_df(spark, SCHEMA, generate_skewed_events(5)), ["key"], ["time"]
    )
    hot_keys = (
        set()
        if ordered.hot is None
        else {row.key for row in ordered.hot.rows.collect()}
    )
    assert hot_keys == ({None, 0} if route == "hot" else set())


def test_duplicate_rows_of_hot_key_are_distributed_across_partitions(
    spark, split_hot_keys
):
    duplicates_df = spark.range(0, 800, numPartitions=8).select(
        *((F.col("id") * 0).alias(name) for name in ("key", "time"))
    )
    ordered = sequences.order_within_keys(duplicates_df, ["key"], ["time"])
    assert (
        ordered.hot.rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200
    )
    assert_rows_equal(
        ordered.with_columns(n=sequences.row_number()).rows().select("n"),
        [(n,) for n in range(1, 801)],
    )
