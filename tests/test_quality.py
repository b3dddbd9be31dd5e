"""Tests for data quality checks and audits, using hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from tallylake.feeds import CANCELLED, PURCHASE, REFUNDED, STARTED
from tallylake.plans.queries import daily_gmv
from tallylake.quality import audits, checks
from tallylake.quality.queries import gmv_reconciliation
from tests.compare import assert_rows_equal
from tests.samples import at, extra, feeds, create_df, item, purchase


def test_total_mismatch_check_tolerates_floating_point_error(spark):
    purchases = [
        purchase(1, total=0.3),
        purchase(2, total=0.31),
        purchase(3, total=None),
        purchase(4, total=9.0),
    ]
    mismatches_df = checks.find_total_mismatches(
        feeds(spark, purchases, [item(n, 3, 0.1) for n in (1, 2, 3)])
    )
    assert_rows_equal(mismatches_df.select("purchase_id", "expected_total"), [(2, 0.3)])


def test_item_referenced_only_by_superseded_version_is_orphaned(spark):
    purchases = [purchase(1), purchase(1, arrived="01-06 10:00", prod_item_id=2)]
    dangling_df = checks.find_dangling_keys(
        feeds(spark, purchases, [item(1), item(1)], [extra(1, None), extra(None)])
    )
    assert_rows_equal(
        dangling_df.drop("record_partition"),
        [
            ("purchase_without_item", 1),
            ("item_without_purchase", 1),
            ("extra_info_without_purchase", None),
        ],
    )


def test_lifecycle_rules_check_all_versions_regardless_of_order(spark):
    rows = [purchase(1), purchase(1, STARTED, None, arrived="02-01 10:00")]
    rows += [
        purchase(2, STARTED, None),
        purchase(2, REFUNDED),
        purchase(3, CANCELLED),
        purchase(4, None),
    ]
    assert_rows_equal(
        checks.find_lifecycle_violations(create_df(spark, PURCHASE.schema, rows)).drop(
            "purchase_partition"
        ),
        [(2, False, True, False), (3, True, False, True), (4, True, False, False)],
    )


def test_conflicts_exclude_exact_duplicates_and_are_resolved_by_later_versions(spark):
    rows = [
        extra(1),
        extra(1),
        extra(2),
        extra(2, None),
        extra(3, "a", None),
        extra(3, "b", None),
        extra(3),
    ]
    conflicts_df = checks.find_conflicting_versions(feeds(spark, extra_info=rows)).drop(
        "feed", "record_partition"
    )
    assert_rows_equal(
        conflicts_df, [(2, at("01-05 10:00"), 2, True), (3, None, 2, False)]
    )


def test_purchase_is_labeled_with_first_matching_fault_scenario(spark):
    rows = [purchase(n, STARTED, None, arrived="01-07 00:00") for n in (1, 2, 3)]
    rows += [
        purchase(1, total=1.0),
        purchase(1, total=1.0),
        purchase(2, total=1.0),
        purchase(3),
    ]
    rows += [purchase(4), purchase(4, STARTED, None, arrived="01-06 23:59")]
    purchases_df = create_df(spark, PURCHASE.schema, rows)
    assert_rows_equal(
        audits.label_fault_scenarios(purchases_df).drop("purchase_partition"),
        [(1, "duplicate"), (2, "correction"), (3, "late"), (4, "none")],
    )
    rolled_back_df = audits.find_rolled_back_purchases(purchases_df).select(
        "purchase_id", "lost_value"
    )
    assert_rows_equal(rolled_back_df, [(1, 1.0), (2, 1.0), (3, 100.0), (4, 100.0)])


def test_reconciliation_matches_source_row_count_and_total_gmv(spark, messy, messy_dir):
    counted_value = F.when(F.col("outcome") == "counted", F.col("total_value"))
    row_count, total_gmv = (
        gmv_reconciliation(spark, messy_dir)
        .agg(F.sum("row_count"), F.sum(counted_value))
        .first()
    )
    assert row_count == len(messy[PURCHASE.name])
    assert total_gmv == pytest.approx(
        daily_gmv(spark, messy_dir).agg(F.sum("gmv")).first()[0], abs=1e-6
    )
