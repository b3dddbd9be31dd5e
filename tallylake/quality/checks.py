"""Data quality checks that report the values, rows and records violating the feed rules.

All checks take raw feeds and deduplicate them to current versions where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import (
    APPROVED,
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    CANCELLED,
    EXTRA_INFO,
    ITEM,
    MAX_RELEASE_DAYS,
    PURCHASE,
    REFUNDED,
    STARTED,
    SUBSIDIARIES,
    Bronze,
    Feed,
)
from tallylake.functions.logic import all_not_null, any_true, any_row_matches, holds
from tallylake.functions.purchases import has_status, line_total
from tallylake.functions.time import month_key
from tallylake.operators.joins import concat, lookup
from tallylake.operators.versions import find_version_conflicts
from tallylake.plans.producers import with_owner
from tallylake.plans.silver import current, current_purchases, with_item
from tallylake.quality.rules import (
    event_rules,
    item_rules,
    is_outside_domain,
    required_rules,
)
from tallylake.sources.scratch import materialize


def count_missing_fields_by_day(purchases: DataFrame) -> DataFrame:
    """Count total events, nulls in each required field, and events with any such null, per arrival date."""
    rules = required_rules()
    return (
        purchases.withColumns(rules)
        .groupBy(ARRIVAL_DATE)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in rules),
            F.count_if(any_true(rules)).alias("failing_rows"),
        )
    )


def find_domain_violations(bronze: Bronze) -> DataFrame:
    """Return each invalid status, quantity and subsidiary with its row count and first and last arrival time."""
    violations = {
        "purchase_status": bronze.purchases.where(event_rules()["bad_status"]),
        "item_quantity": bronze.items.where(item_rules()["bad_quantity"]),
        "subsidiary": bronze.extra_info.where(
            is_outside_domain("subsidiary", SUBSIDIARIES)
        ),
    }
    invalid_values = concat(
        df.select(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("bad_value"),
            ARRIVAL_TIME,
        )
        for name, df in violations.items()
    )
    return invalid_values.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count"),
        F.min(ARRIVAL_TIME).alias("first_seen"),
        F.max(ARRIVAL_TIME).alias("last_seen"),
    )


def find_total_mismatches(bronze: Bronze) -> DataFrame:
    """Return current purchases whose total differs from item quantity times unit price."""
    joined_df = with_item(
        current_purchases(bronze.purchases), current(bronze.items, ITEM)
    )
    return joined_df.where(item_rules()["bad_total"]).select(
        *PURCHASE.key,
        "purchase_total_value",
        "item_quantity",
        "purchase_value",
        line_total().alias("expected_total"),
    )


def find_producer_mismatches(bronze: Bronze, producer_ranges: DataFrame) -> DataFrame:
    """Return current purchases that have an `unknown_product` or are attributed to a `wrong_producer`."""
    joined_df = with_item(
        current_purchases(bronze.purchases), current(bronze.items, ITEM)
    )
    # Look up owners using the raw feed's product IDs, which only requires scanning one column.
    owners = with_owner(
        bronze.items.select("product_id").distinct(),
        producer_ranges,
        "expected_producer_id",
    )
    expected = F.col("expected_producer_id")
    is_wrong_producer = ~expected.eqNullSafe(F.col("producer_id"))
    problem = F.when(expected.isNull(), "unknown_product").when(
        is_wrong_producer, "wrong_producer"
    )
    return (
        lookup(joined_df, owners, ["product_id"], "inner")
        .select(
            *PURCHASE.key,
            "product_id",
            "producer_id",
            expected,
            problem.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def flag_purchase_matches(bronze: Bronze) -> DataFrame:
    """Add `has_item` and `has_extra_info` flags to current purchases. Any record version counts as a match."""
    extra_info = (
        bronze.extra_info.select(*EXTRA_INFO.key)
        .distinct()
        .withColumn("has_extra_info", F.lit(True))
    )
    items = (
        bronze.items.select(*ITEM.key).distinct().withColumn("has_item", F.lit(True))
    )
    purchases = current_purchases(bronze.purchases).join(
        extra_info, list(EXTRA_INFO.key), "left"
    )
    return lookup(purchases, items, ITEM.key).fillna(
        {"has_item": False, "has_extra_info": False}
    )


def find_dangling_keys(bronze: Bronze) -> DataFrame:
    """Return the keys of purchases with no item or extra info, and of items and extra info with no purchase."""
    purchases = materialize(
        flag_purchase_matches(bronze).select(
            *PURCHASE.key, *ITEM.key, "has_item", "has_extra_info"
        )
    )
    violations = {
        "purchase_without_item": purchases.where(~F.col("has_item")).select(
            *PURCHASE.record_key()
        ),
        "purchase_without_extra_info": purchases.where(~F.col("has_extra_info")).select(
            *PURCHASE.record_key()
        ),
        "item_without_purchase": _find_orphan_keys(bronze.items, ITEM, purchases),
        "extra_info_without_purchase": _find_orphan_keys(
            bronze.extra_info, EXTRA_INFO, purchases
        ),
    }
    return concat(
        keys.select(F.lit(problem).alias("problem"), "*")
        for problem, keys in violations.items()
    )


def lifecycle_flags() -> dict[str, Column]:
    """Return aggregate expressions that flag status rule violations across a purchase's full history."""
    return {
        "no_start": ~any_row_matches(has_status(STARTED)),
        "refund_without_approval": any_row_matches(has_status(REFUNDED))
        & ~any_row_matches(has_status(APPROVED)),
        "release_while_unpaid": any_row_matches(
            has_status(STARTED, CANCELLED) & F.col("release_date").isNotNull()
        ),
    }


def find_lifecycle_violations(purchases: DataFrame) -> DataFrame:
    """Return purchases whose history violates a status rule, regardless of arrival order."""
    flags = lifecycle_flags()
    flagged_df = purchases.groupBy(*PURCHASE.key).agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    return flagged_df.where(any_true(flags))


def date_flags() -> dict[str, Column]:
    """Return non-null boolean expressions that flag inconsistent derived columns in a purchase event."""
    return {
        "wrong_partition": holds(F.col(PURCHASE.partition) != month_key("order_date")),
        "wrong_arrival_date": holds(F.col(ARRIVAL_DATE) != F.to_date(ARRIVAL_TIME)),
        "odd_release_lag": holds(
            ~F.datediff("release_date", "order_date").between(0, MAX_RELEASE_DAYS)
        ),
    }


def find_inconsistent_dates(purchases: DataFrame) -> DataFrame:
    """Return events whose partition, arrival date or release date is inconsistent with their other columns."""
    flags = date_flags()
    dates = purchases.select(
        *PURCHASE.key, "order_date", "release_date", ARRIVAL_TIME, ARRIVAL_DATE
    )
    return dates.withColumns(flags).where(any_true(flags))


def find_conflicting_versions(bronze: Bronze) -> DataFrame:
    """Return records in each feed that have different versions with the same arrival time."""
    return concat(
        find_version_conflicts(events, feed.key, ARRIVAL_TIME).select(
            F.lit(feed.name).alias("feed"),
            *feed.record_key(),
            ARRIVAL_TIME,
            "distinct_versions",
            "is_newest",
        )
        for feed, events in bronze.by_feed()
    )


def _find_orphan_keys(events: DataFrame, feed: Feed, purchases: DataFrame) -> DataFrame:
    """Return feed keys that no purchase references. Unlike an anti join, this deduplicates the keys first."""
    references = purchases.where(all_not_null(*feed.key)).select(
        *feed.key, F.lit(True).alias("used")
    )
    keys = (
        concat([events.select(*feed.key), references])
        .groupBy(*feed.key)
        .agg(F.count("used").alias("uses"))
    )
    return keys.where(F.col("uses") == 0).select(*feed.record_key())
