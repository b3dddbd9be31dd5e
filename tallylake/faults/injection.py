"""Inject the three delivery faults that silver must handle: duplicates, corrections and late arrivals.

`is_selected` is a predicate on the purchase key that selects the affected purchases. Each injector
returns the feeds with their schemas unchanged, and a report with one row per key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.faults.synthesis import DEFAULT_SEED
from tallylake.feeds import ARRIVAL_TIME, EXTRA_INFO, ITEM, PURCHASE, Bronze, Feed
from tallylake.functions.draws import DeterministicRandom
from tallylake.functions.logic import all_not_null, holds
from tallylake.functions.purchases import arrival_columns, business_date
from tallylake.functions.time import MINUTES_PER_DAY, add_minutes
from tallylake.operators.joins import concat, lookup
from tallylake.operators.sequences import order_within_keys, row_number
from tallylake.operators.versions import total_order_columns
from tallylake.plans.silver import current, current_purchases, with_item
from tallylake.sources.scratch import materialize

# Inclusive bounds for a correction's new quantity and delay, and for a late event's delay.
_MAX_QUANTITY = 6
_CORRECTION_HOURS = (1, 5)
_LATE_DAYS = (1, 15)


class InjectionResult(NamedTuple):
    """The feeds after fault injection, and a per-key report of the changes."""

    feeds: Bronze
    report: DataFrame


def sample_purchases(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that samples about `fraction` of the purchase keys, deterministically for a seed."""
    return DeterministicRandom(seed, PURCHASE.key).chance("chosen", fraction)


def duplicate_events(bronze: Bronze, is_selected: Column) -> InjectionResult:
    """Duplicate every purchase, extra-info and item row of the selected purchases.

    The report lists each feed's keys with their `rows_before` and `rows_after` counts.
    """
    selected_df = materialize(
        bronze.purchases.where(all_not_null(*PURCHASE.key) & is_selected)
    )

    def filter_to_selected_keys(events_df: DataFrame, feed: Feed) -> DataFrame:
        return materialize(
            lookup(
                events_df,
                selected_df.select(*feed.key).distinct(),
                feed.key,
                "left_semi",
            )
        )

    duplicates = Bronze(
        selected_df,
        filter_to_selected_keys(bronze.items, ITEM),
        filter_to_selected_keys(bronze.extra_info, EXTRA_INFO),
    )
    keys_df = concat(
        events_df.select(
            F.lit(feed.name).alias("feed"),
            *feed.record_key(),
            F.lit(source is bronze).alias("original"),
        )
        for source in (bronze, duplicates)
        for feed, events_df in source.by_feed()
    )
    report_df = keys_df.groupBy("feed", "record_id", "record_partition").agg(
        F.count_if("original").alias("rows_before"), F.count("*").alias("rows_after")
    )
    return InjectionResult(
        Bronze(*map(concat, zip(bronze, duplicates, strict=True))), report_df
    )


def correct_quantities(
    bronze: Bronze, is_selected: Column, seed: int = DEFAULT_SEED
) -> InjectionResult:
    """Append a later version of each selected purchase and its item, with a different quantity.

    A purchase is eligible if its current row has an arrival time and a matching item. The report lists
    all eligible purchases; the new values are null for those not selected.
    """
    rng = DeterministicRandom(seed, PURCHASE.key)
    quantity = F.col("item_quantity")
    rotated_quantity = (
        quantity - 1 + rng.integer("quantity", 1, _MAX_QUANTITY - 1)
    ) % _MAX_QUANTITY + 1
    new_quantity = F.when(
        quantity.between(1, _MAX_QUANTITY), rotated_quantity
    ).otherwise(rng.integer("quantity", 1, _MAX_QUANTITY))
    new_arrival = add_minutes(
        F.col(ARRIVAL_TIME), rng.integer("hours", *_CORRECTION_HOURS) * 60
    )
    timestamped_df = current_purchases(bronze.purchases).where(
        F.col(ARRIVAL_TIME).isNotNull()
    )
    plan_df = materialize(
        with_item(timestamped_df, current(bronze.items, ITEM), "inner")
        .withColumns(
            {
                "new_quantity": F.when(is_selected, new_quantity),
                "new_arrival": F.when(is_selected, new_arrival),
            }
        )
        .withColumn("new_total", F.col("new_quantity") * F.col("purchase_value"))
    )

    corrections_df = plan_df.where(F.col("new_arrival").isNotNull()).withColumns(
        {
            "item_quantity": F.col("new_quantity"),
            "purchase_total_value": F.col("new_total"),
            **arrival_columns(F.col("new_arrival")),
        }
    )
    faulted_feeds = bronze._replace(
        purchases=concat([bronze.purchases, corrections_df.select(*PURCHASE.columns)]),
        items=concat([bronze.items, corrections_df.select(*ITEM.columns)]),
    )
    report_df = plan_df.select(
        *PURCHASE.key,
        F.col(ARRIVAL_TIME).alias("last_arrival"),
        F.col("purchase_total_value").alias("old_total"),
        quantity.alias("old_quantity"),
        "purchase_value",
        "new_quantity",
        "new_total",
        "new_arrival",
    )
    return InjectionResult(faulted_feeds, report_df)


def delay_first_events(
    bronze: Bronze, is_selected: Column, seed: int = DEFAULT_SEED
) -> InjectionResult:
    """Delay the first purchase row and the first extra-info row of each selected purchase.

    Both get the same arrival time, some days after the purchase's last business date, so that the
    initial event arrives after the final status. No rows are added or dropped. The report lists every
    purchase that has a business date and an arrival time, with its `new_arrival` and `rows_moved`.
    """
    rng = DeterministicRandom(seed, PURCHASE.key)
    delayed_date = F.date_add("business_date", rng.integer("days late", *_LATE_DAYS))
    new_arrival = add_minutes(
        delayed_date, rng.integer("minute", 0, MINUTES_PER_DAY - 1)
    )
    first_extra_info_df = bronze.extra_info.groupBy(*EXTRA_INFO.key).agg(
        F.min(ARRIVAL_TIME).alias("first_extra_arrival")
    )
    plan_df = materialize(
        bronze.purchases.groupBy(*PURCHASE.key)
        .agg(
            F.max(business_date()).alias("business_date"),
            F.min(ARRIVAL_TIME).alias("first_arrival"),
        )
        .where(all_not_null(*PURCHASE.key, "business_date", "first_arrival"))
        .join(first_extra_info_df, list(PURCHASE.key), "left")
        .withColumn("new_arrival", F.when(is_selected, new_arrival))
        .withColumn(
            "rows_moved",
            F.when(
                is_selected, F.nvl2("first_extra_arrival", F.lit(2), F.lit(1))
            ).otherwise(0),
        )
    )
    delays_df = plan_df.where(F.col("rows_moved") > 0).select(
        *PURCHASE.key, F.lit(1).cast("long").alias("nth"), "new_arrival"
    )

    def apply_delays(events_df: DataFrame, feed: Feed) -> DataFrame:
        is_eligible = all_not_null(*feed.key, ARRIVAL_TIME) & holds(is_selected)
        oldest_first = order_within_keys(
            events_df.where(is_eligible),
            feed.key,
            total_order_columns(events_df, feed.key, [ARRIVAL_TIME]),
        )
        joined_df = lookup(
            oldest_first.with_columns(nth=row_number()).rows(),
            delays_df,
            [*feed.key, "nth"],
        )
        arrival_updates = {
            name: F.coalesce(value, name)
            for name, value in arrival_columns(F.col("new_arrival")).items()
        }
        return concat(
            [
                events_df.where(~is_eligible),
                joined_df.withColumns(arrival_updates).select(*events_df.columns),
            ]
        )

    faulted_feeds = Bronze(
        apply_delays(bronze.purchases, PURCHASE),
        bronze.items,
        apply_delays(bronze.extra_info, EXTRA_INFO),
    )
    return InjectionResult(faulted_feeds, plan_df)
