"""Purchase state history and point-in-time enrichment of purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.feeds import (
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    EXTRA_INFO,
    ITEM,
    PURCHASE,
    Bronze,
    Feed,
)
from tallylake.operators.versions import as_of_join, build_version_history


def build_purchase_history(purchases: DataFrame) -> DataFrame:
    """Build the SCD Type 2 purchase history. Each state is valid from its arrival until the next state arrives."""
    return build_version_history(
        _drop_arrival_date(purchases, PURCHASE), PURCHASE.key, ARRIVAL_TIME
    )


def enrich_purchase_events(bronze: Bronze) -> DataFrame:
    """Enrich each purchase event with its item and subsidiary as of its arrival time."""
    event_columns = [
        *PURCHASE.key,
        "purchase_status",
        "purchase_total_value",
        ARRIVAL_TIME,
    ]
    events = bronze.purchases.select(*event_columns, *ITEM.key)
    with_items = as_of_join(
        events, _drop_arrival_date(bronze.items, ITEM), ITEM.key, ARRIVAL_TIME
    ).drop(*ITEM.key)
    return as_of_join(
        with_items,
        _drop_arrival_date(bronze.extra_info, EXTRA_INFO),
        EXTRA_INFO.key,
        ARRIVAL_TIME,
        keys_like=events,
    )


def _drop_arrival_date(events: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's columns except the arrival date, which is only ingestion metadata."""
    return events.select(*feed.columns).drop(ARRIVAL_DATE)
