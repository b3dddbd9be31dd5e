"""Tests for the physical plan properties required to scale to large feeds."""

import re

import pytest

from tallylake.analytics.queries import gmv_rule_comparison
from tallylake.cli import discover_queries
from tallylake.jobs.gold import run_gold
from tallylake.jobs.queries import parquet_scan
from tallylake.jobs.silver import store_silver
from tallylake.periods import Period
from tallylake.plans import queries
from tests.compare import get_parquet_mtimes, get_physical_plan
from tests.samples import day, feeds, purchase

READ_ONLY_QUERIES = [
    name
    for name, query in discover_queries().items()
    if not query.__module__.startswith("tallylake.jobs")
]


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cartesian_joins_nested_loops_or_python_udfs(
    spark, small_dir, name
):
    plan = get_physical_plan(discover_queries()[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.daily_gmv, 4),
        (queries.purchase_clean, 5),
        (queries.purchase_history, 1),
    ],
)
def test_number_of_shuffles(spark, small_dir, query, shuffles):
    assert get_physical_plan(query(spark, small_dir)).count("Exchange ") == shuffles


def test_each_feed_is_partially_deduplicated_before_shuffle(spark, small_dir):
    assert (
        len(
            re.findall(
                "WindowGroupLimit .* Partial",
                get_physical_plan(queries.purchase_clean(spark, small_dir)),
            )
        )
        == 3
    )


def test_gmv_does_not_scan_item_feed(spark, small_dir):
    assert "product_item" not in get_physical_plan(queries.daily_gmv(spark, small_dir))


def test_cutoff_filter_is_pushed_down_to_every_feed_scan(spark, small_dir):
    assert (
        get_physical_plan(queries.silver_as_of(spark, small_dir)).count(
            "LessThan(transaction_datetime"
        )
        == 3
    )


def test_gold_prunes_silver_columns_and_pushes_down_date_filter(spark, small_dir):
    plan = get_physical_plan(parquet_scan(spark, small_dir))
    assert "GreaterThanOrEqual(release_date,2026-01-01)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_incremental_publish_prunes_silver_partitions_by_month(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")
    release_dates = ["01-31", "02-01", "03-01", None]
    store_silver(
        feeds(
            spark, [purchase(n, released=date) for n, date in enumerate(release_dates)]
        ),
        silver_path,
    )
    run_gold(spark, silver_path, gold_path, Period(day("01-31"), day("01-31")))
    pruned_files = (
        get_parquet_mtimes(silver_path).keys()
        - get_parquet_mtimes(f"{silver_path}/release_month=202602").keys()
    )
    assert len(pruned_files) == 3
    for path in pruned_files:
        # Intentionally corrupt the file so the test fails if Spark reads it.
        path.write_bytes(b"not parquet")
    assert run_gold(
        spark, silver_path, gold_path, Period(day("01-31"), day("02-01"))
    ).dates == [day("02-01")]


def test_rule_comparison_scans_and_shuffles_raw_feed_once(spark, small_dir):
    plan = get_physical_plan(gmv_rule_comparison(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(purchase_id", plan)) == 1


def test_rule_comparison_has_no_sort_after_expand(spark, small_dir):
    plan_after_expand, _ = get_physical_plan(
        gmv_rule_comparison(spark, small_dir)
    ).split("Expand ")
    assert "Sort" not in plan_after_expand
