"""Purchase lifecycle reports: status funnel, status transitions and retry detection.

These reports read every version in the raw purchase feed, not just the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, CANCELLED, ITEM, PURCHASE, REFUNDED, STATUSES
from tallylake.functions.logic import all_not_null, any_row_matches
from tallylake.functions.purchases import has_status, is_decided, is_paid
from tallylake.functions.time import interval_to_minutes
from tallylake.operators.components import connected_components
from tallylake.operators.joins import lookup
from tallylake.operators.sequences import order_within_keys, lag
from tallylake.operators.statistics import order_statistics
from tallylake.operators.versions import total_order_columns
from tallylake.sources.scratch import materialize


def get_status_funnel(purchases: DataFrame) -> DataFrame:
    """Count purchases per order date that were ever paid, cancelled or refunded, or are still undecided."""
    outcomes = {
        "paid": any_row_matches(is_paid()),
        "cancelled": any_row_matches(has_status(CANCELLED)),
        "refunded": any_row_matches(has_status(REFUNDED)),
        "undecided": ~any_row_matches(is_decided()),
    }
    return (
        purchases.groupBy(*PURCHASE.key)
        .agg(
            F.min("order_date").alias("order_date"),
            *(flag.alias(name) for name, flag in outcomes.items()),
        )
        .groupBy("order_date")
        .agg(
            F.count("*").alias("purchases"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
        .withColumns(
            {
                "paid_rate": F.col("paid") / F.col("purchases"),
                "refund_rate": F.try_divide("refunded", "paid"),
            }
        )
    )


def transitions(purchases: DataFrame) -> DataFrame:
    """Return the count and the median and maximum duration of each status transition, by arrival order.

    Duplicate rows are adjacent after sorting, so dropping rows equal to the previous one deduplicates
    them without an extra shuffle.
    """
    events = purchases.select(*PURCHASE.columns).where(F.col(ARRIVAL_TIME).isNotNull())
    order_cols = total_order_columns(events, PURCHASE.key, [ARRIVAL_TIME])
    current_event = F.struct(*order_cols)
    previous_event = F.col("before")
    event_pairs = (
        order_within_keys(events, PURCHASE.key, order_cols)
        .with_columns(before=lag(current_event))
        .rows()
        .where(previous_event != current_event)
        .select(
            _normalize_status(previous_event["purchase_status"]).alias("from_status"),
            _normalize_status(F.col("purchase_status")).alias("to_status"),
            (F.col(ARRIVAL_TIME) - previous_event[ARRIVAL_TIME]).alias("gap"),
        )
    )
    return order_statistics(event_pairs, ["from_status", "to_status"], "gap").select(
        "from_status",
        "to_status",
        F.col("count").alias("transitions"),
        (interval_to_minutes(F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
            "median_minutes"
        ),
        interval_to_minutes(F.col("highest")).alias("max_minutes"),
    )


def find_retry_groups(purchases: DataFrame) -> DataFrame:
    """Assign each purchase id to its connected component, where shared items link purchases.

    `group_id` is the group's smallest id. A `paid_in_group` above 1 suggests a checkout that was
    retried and then paid more than once.
    """
    events = purchases.where(F.col("purchase_id").isNotNull())
    components = connected_components(_build_shared_item_edges(events)).toDF(
        "purchase_id", "component"
    )
    members = materialize(
        events.groupBy("purchase_id")
        .agg(any_row_matches(is_paid()).alias("paid"))
        .join(components, "purchase_id", "left")
    )
    linked = members.where(F.col("component").isNotNull())
    groups = linked.groupBy("component").agg(
        F.min("purchase_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("paid").alias("paid_in_group"),
    )
    singletons = members.where(F.col("component").isNull()).withColumns(
        {
            "group_id": F.col("purchase_id"),
            "group_size": F.lit(1),
            "paid_in_group": F.col("paid").cast("long"),
        }
    )
    return singletons.unionByName(lookup(linked, groups, ["component"])).drop(
        "component", "paid"
    )


def _build_shared_item_edges(purchases: DataFrame) -> DataFrame:
    """Link each purchase to the smallest id sharing its item. A star graph per item avoids all-pairs edges."""
    purchase_items = purchases.where(all_not_null(*ITEM.key)).select(
        "purchase_id", *ITEM.key
    )
    shared_items = (
        purchase_items.groupBy(*ITEM.key)
        .agg(
            F.min("purchase_id").alias("first_user"),
            F.max("purchase_id").alias("last_user"),
        )
        .where(F.col("first_user") != F.col("last_user"))
    )
    return lookup(purchase_items, shared_items, ITEM.key, "inner").select(
        "purchase_id", "first_user"
    )


def _normalize_status(status: Column) -> Column:
    return F.when(status.isin(*STATUSES), status).otherwise("other")
