"""Test exact statistics against brute-force results and approximate statistics against their error bounds."""

import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.analytics.queries import approx_distinct_buyers
from tallylake.monitoring.queries import approx_lag_quantiles
from tallylake.operators.sketches import find_heavy_hitters
from tallylake.operators.statistics import sigma_clipped_stats, order_statistics
from tallylake.plans import sql
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.samples import create_df


def create_key_value_df(spark, value_type, groups):
    return create_df(
        spark,
        f"key string, value {value_type}",
        [(key, value) for key in groups for value in groups[key]],
    )


def test_order_statistics_computes_medians_of_odd_and_even_sized_groups(
    spark, split_hot_keys
):
    groups = {
        "one": [4],
        "even": [1, 1, 8, 9],
        None: [5, 5, 5, 7, -1],
        "hot": [n * n % 97 for n in range(200)],
    }
    expected = [
        (key, len(v), statistics.median_low(v), statistics.median_high(v), max(v))
        for key, v in groups.items()
    ]
    assert_rows_equal(
        order_statistics(
            create_key_value_df(spark, "long", groups | {"blank": [None]}),
            ["key"],
            "value",
        ),
        expected,
    )


def test_sigma_clipping_removes_outliers_iteratively_up_to_max_passes(spark):
    groups = {
        "layers": [1.0] * 30 + [1e2, 1e4, 1e6],
        "single": [5.0, None],
        "level": [2.0, 2.0],
        None: [1.0],
    }
    stats_df = sigma_clipped_stats(
        create_key_value_df(spark, "double", groups),
        "key",
        "value",
        deviations=3,
        slack=0.005,
        max_passes=2,
    )
    assert_rows_equal(
        stats_df,
        [
            ("layers", 33, 31, 1.0, 100.0, 130 / 31),
            ("single", 1, 1, 5.0, 5.0, 5.0),
            ("level", 2, 2, 2.0, 2.0, 2.0),
        ],
    )


def test_finds_heavy_hitters_within_and_across_partitions(spark):
    id_col = F.col("id")
    df = spark.range(0, 20_000, numPartitions=7).select(
        F.when(id_col < 200, -1)
        .when(id_col > 19_800, -2)
        .otherwise(id_col)
        .alias("bunched"),
        F.when(id_col % 100 == 0, -3).when(id_col % 2 == 0, id_col).alias("spread"),
    )
    assert_rows_equal(
        find_heavy_hitters(df, df.columns, 0.01),
        [("bunched", -1, 200), ("spread", -3, 200)],
    )


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir", "empty_dir"])
def test_distinct_buyers_are_estimated_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"SELECT release_date, list(buyer_id) FROM {sql.current_purchases()} WHERE {sql.counted()} GROUP BY ALL"
    buyers_by_date = dict(connect_duckdb(data_dir).sql(query).fetchall())
    result = collect_rows(approx_distinct_buyers(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(date, len(ids)) for date, ids in buyers_by_date.items()],
    )
    for date, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            distinct_buyers = {
                buyer
                for offset in range(window_days)
                for buyer in buyers_by_date.get(date - timedelta(offset), ())
            } - {None}
            assert estimate == pytest.approx(len(distinct_buyers), rel=0.03)


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir", "empty_dir"])
def test_lag_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT producer_id, list_sort(list(lag))
        FROM (SELECT producer_id, floor(epoch(transaction_datetime - order_date::TIMESTAMP) / 60) AS lag FROM purchase)
        WHERE lag IS NOT NULL GROUP BY ALL
    """
    lags = dict(connect_duckdb(data_dir).sql(query).fetchall())
    result = collect_rows(approx_lag_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(producer, len(values)) for producer, values in lags.items()],
    )
    for producer, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(lags[producer], estimate) + 1
            max_rank = bisect_right(lags[producer], estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
