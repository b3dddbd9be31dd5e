"""Tests for lookups, range joins and connected components."""

import random
from unittest.mock import Mock

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.operators.components import connected_components
from tallylake.operators.joins import concat, join_null_safe, lookup
from tallylake.operators.ranges import range_join
from tallylake.operators.versions import latest_by_key
from tallylake.plans.producers import with_owner
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import PRODUCER_RANGE_SCHEMA
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.samples import create_df

LONGS = st.integers(-600, 600) | st.integers(-(2**63), 2**63 - 1)


def test_concat_unions_by_name_and_keeps_duplicates(spark):
    row_by_schema = {"a long, b long": (1, 2), "b long, a long": (2, 1), "b long": (3,)}
    dfs = [create_df(spark, schema, [row]) for schema, row in row_by_schema.items()]
    assert_rows_equal(concat(dfs), [(1, 2), (1, 2), (None, 3)])


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = create_df(spark, "k long, a long", [(None, 1), (1, 2)])
    right_df = create_df(spark, "k long, b long", [(None, 3), (2, 4)])
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["k"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


def test_lookup_matches_int_and_long_join_keys(spark):
    lookup_df = create_df(spark, "key long, value string", [(1, "a"), (2**40, "b")])
    assert_rows_equal(
        lookup(create_df(spark, "key int", [(1,), (0,)]), lookup_df, ["key"]),
        [(1, "a"), (0, None)],
    )


@pytest.mark.parametrize("hot", [7, None])
def test_lookup_uses_aqe_skew_join_for_hot_key(spark, configure, hot):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 4 > 0, hot).otherwise(F.col("id"))
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = latest_by_key(
        spark.range(80_000).selectExpr("id div 2 AS key", "id AS time"),
        ["key"],
        ["time"],
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"])
    rows = joined_df.collect()
    assert len(rows) == 40_000
    assert all(
        row.time == (None if row.key is None else 2 * row.key + 1) for row in rows
    )
    assert "skew=true" in get_physical_plan(joined_df)


@given(
    ranges=st.lists(st.tuples(LONGS, LONGS), min_size=10),
    points=st.lists(LONGS, min_size=10),
)
@example(
    ranges=[(-(2**63), 2**63 - 1), (255, 256), (0, 255), (0, 256), (-1, 0), (5, 4)],
    points=[1, 257],
)
def test_range_join_matches_filtered_cross_join(spark, ranges, points):
    points = points + [bound for bounds in ranges for bound in bounds]
    joined_df = range_join(
        create_df(spark, "point long", [(point,) for point in (*points, None)]),
        "point",
        create_df(spark, "low long, high long", ranges),
        "low",
        "high",
    )
    assert_rows_equal(
        joined_df,
        [
            (point, low, high)
            for point in points
            for low, high in ranges
            if low <= point <= high
        ],
    )


def test_strict_owner_lookup_raises_with_unmatched_product_id(spark):
    ranges_df = create_df(spark, PRODUCER_RANGE_SCHEMA, [(2, 10, 20), (1, 20, 30)])
    assert_rows_equal(
        with_owner(
            create_df(spark, "product_id long", [(20,)]), ranges_df, strict=True
        ),
        [(20, 1, 2)],
    )
    with pytest.raises(PySparkException, match="no producer range holds product 31"):
        with_owner(
            create_df(spark, "product_id long", [(20,), (31,)]), ranges_df, strict=True
        ).count()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(-1, -n) for n in range(2, 300)]
        + [(5000, 5000), (0, 1), (None, 1)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    expected = []
    for edge in map(set, edges):
        if len(edge - {None}) == 2:
            overlapping = [group for group in expected if group & edge]
            expected = [group for group in expected if not group & edge] + [
                edge.union(*overlapping)
            ]

    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_star_graph_converges_in_two_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("tallylake.operators.components.materialize", materialize_spy)
    labels_df = connected_components(
        spark.range(1, 20_000).selectExpr("id", "0L AS centre")
    )
    assert_rows_equal(
        labels_df.groupBy("component").count().select("count"), [(20_000,)]
    )
    assert materialize_spy.call_count <= 3
