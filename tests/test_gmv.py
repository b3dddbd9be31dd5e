"""Tests for silver and gold business rules, using datasets small enough to verify by hand."""

import pytest

from tallylake.feeds import CANCELLED, REFUNDED, STARTED
from tallylake.periods import Period
from tallylake.plans.gold import (
    build_gold,
    diff_gold,
    gold_from_bronze,
    sort_for_report,
)
from tallylake.plans.replay import replay_first_publications, sales_by_age
from tallylake.plans.silver import VersionPolicy, bronze_as_of, build_silver
from tallylake.sources.gold_partitions import GOLD_SCHEMA
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import at, day, extra, feeds, create_df, item, purchase

JANUARY = Period(day("01-01"), day("01-31"))


@pytest.fixture(scope="module")
def bronze(spark):
    purchases = [
        purchase(1, STARTED, None, 100.0, "01-05 10:00"),
        purchase(1, total=100.0, arrived="01-05 10:10"),
        # Duplicate event.
        purchase(2, total=50.0),
        purchase(2, total=50.0),
        # A later version corrects the total.
        purchase(3, total=100.0, arrived="01-05 12:10"),
        purchase(3, total=300.0, arrived="01-05 15:10"),
        # Out-of-order events: STARTED arrives after APPROVED.
        purchase(4, released="01-07", total=150.0),
        purchase(4, STARTED, None, 150.0, "01-15 09:00"),
        purchase(5, released="01-07", total=200.0),
        purchase(5, REFUNDED, "01-07", 200.0, "01-05 14:20"),
        purchase(6, CANCELLED, "01-07", 250.0),
        # No matching item or extra info record.
        purchase(7, total=50.0),
        # Same purchase ID in two partitions.
        purchase(8, released="01-31", total=100.0, arrived="01-31 10:00"),
        purchase(
            8,
            released="01-31",
            total=150.0,
            arrived="02-01 10:00",
            purchase_partition=202602,
        ),
        purchase(9, None, "01-07", 50.0),
        purchase(10, released="02-01", total=50.0),
        purchase(11, released="01-08", total=None),
        purchase(12, released="01-01", total=50.0),
        purchase(12, released="01-01", total=999.0, arrived=None),
    ]
    matched_ids = [purchase_id for purchase_id in range(1, 13) if purchase_id != 7]
    extra_info = [
        extra(purchase_id, "internacional" if purchase_id == 3 else "nacional")
        for purchase_id in matched_ids
    ]
    return feeds(
        spark,
        purchases,
        map(item, matched_ids),
        [*extra_info, extra(8, purchase_partition=202602)],
    )


def gmv_by_date(gold_df):
    return dict(gold_df.groupBy("date").sum("gmv").collect())


def test_default_rules_and_report_order(bronze):
    silver_df = build_silver(bronze)
    assert silver_df.count() == 13
    assert collect_rows(sort_for_report(build_gold(silver_df, JANUARY))) == [
        (day("01-01"), "nacional", 50.0),
        (day("01-06"), "internacional", 300.0),
        (day("01-06"), "nacional", 150.0),
        (day("01-06"), None, 50.0),
        (day("01-07"), "nacional", 200.0),
        (day("01-08"), "nacional", None),
        (day("01-31"), "nacional", 250.0),
    ]


@pytest.mark.parametrize(
    ("policy", "changed"),
    [
        (VersionPolicy(by_lifecycle=True), {day("01-07"): 350.0}),
        (VersionPolicy(unique_ids=True), {day("01-31"): 150.0}),
    ],
)
def test_version_policy_changes_gmv_only_for_affected_dates(bronze, policy, changed):
    default_gmv = gmv_by_date(gold_from_bronze(bronze, JANUARY))
    assert (
        gmv_by_date(gold_from_bronze(bronze, JANUARY, policy)) == default_gmv | changed
    )


def test_excluded_statuses_are_configurable(bronze):
    silver_df = build_silver(bronze)
    assert day("01-07") not in gmv_by_date(
        build_gold(silver_df, JANUARY, [CANCELLED, REFUNDED])
    )
    assert gmv_by_date(build_gold(silver_df, JANUARY, []))[day("01-07")] == 450.0


def test_null_keys_deduplicate_to_one_unmatched_record(spark):
    bronze = feeds(
        spark,
        [purchase(None, total=1.0), purchase(None, total=2.0)],
        [item(None)],
        [extra(None)],
    )
    assert_rows_equal(
        build_silver(bronze).select("purchase_total_value", "product_id", "subsidiary"),
        [(2.0, None, None)],
    )


def test_bronze_as_of_keeps_null_arrival_times_and_excludes_rows_at_cutoff(spark):
    rows = [
        purchase(1, arrived=None),
        purchase(2, arrived="01-06 08:59"),
        purchase(3, arrived="01-06 09:00"),
    ]
    assert_rows_equal(
        bronze_as_of(feeds(spark, rows), at("01-06 09:00")).purchases.select(
            "purchase_id"
        ),
        [(1,), (2,)],
    )


def test_date_is_published_by_first_run_with_sales(spark):
    purchases = [
        # Cancelled before any run processes its release date.
        purchase(1, total=1.0),
        purchase(1, CANCELLED, total=1.0, arrived="01-07 08:59"),
        purchase(2, total=2.0, arrived="01-09 09:00"),
        purchase(2, total=20.0, arrived="01-10 09:00"),
    ]
    bronze = feeds(spark, purchases, extra_info=[extra(2, arrived="01-11 00:00")])
    assert_rows_equal(
        replay_first_publications(bronze, JANUARY, JANUARY),
        [(day("01-06"), None, 2.0, day("01-10"))],
    )
    assert_rows_equal(
        sales_by_age(bronze, JANUARY, [1, 4, 5]),
        [(day("01-06"), 4, None, 1, 2.0), (day("01-06"), 5, "nacional", 1, 20.0)],
    )


def test_diff_gold_ignores_changes_within_tolerance_and_unpublished_dates(spark):
    jan_1, nan = day("01-01"), float("nan")
    published = [
        (jan_1, None, 1.0),
        (jan_1, "gone", 1.0),
        (jan_1, "filled", None),
        (jan_1, "nan", nan),
    ]
    recomputed = [
        (jan_1, None, 1.004),
        (jan_1, "new", None),
        (jan_1, "filled", 0.0),
        (jan_1, "nan", nan),
    ]
    diff_df = diff_gold(
        create_df(spark, GOLD_SCHEMA, published),
        create_df(spark, GOLD_SCHEMA, [*recomputed, (day("01-02"), None, 5.0)]),
    )
    diff_by_subsidiary = {row.subsidiary: row.difference for row in diff_df.collect()}
    assert diff_by_subsidiary == {
        "gone": "removed",
        "new": "added",
        "filled": "changed",
    }
