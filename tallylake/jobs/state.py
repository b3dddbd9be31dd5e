"""Persisted feed state that lets incremental jobs avoid rescanning historical bronze data.

Selecting the latest record per key gives the same result regardless of batching, ordering or duplicates.
The state therefore needs only a feed's current rows, batches can arrive arbitrarily late, and upserts
are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import EXTRA_INFO, PURCHASE, Feed
from tallylake.operators.joins import concat, join_null_safe
from tallylake.plans.silver import (
    LATEST_ARRIVAL_POLICY,
    VersionPolicy,
    current,
    current_purchases,
)
from tallylake.session import run_concurrently
from tallylake.sources.snapshots import AppendResult, MonthlyTable, Snapshot

SALES_FEEDS = (PURCHASE, EXTRA_INFO)

_UPSERTS_PER_COMPACTION = 8
_MAX_BROADCAST_KEYS = 500_000


def get_state_table(feed: Feed) -> MonthlyTable:
    """Return a feed's state table. It holds at most a few versions per key, of which the latest is current."""
    return MonthlyTable(feed.name, feed.schema, feed.partition, _UPSERTS_PER_COMPACTION)


def upsert_feeds(
    snapshot: Snapshot,
    batch: Iterable[tuple[Feed, DataFrame]],
    policy: VersionPolicy = LATEST_ARRIVAL_POLICY,
) -> list[AppendResult]:
    """Upsert events into each feed's state and return the batch's latest rows per feed.

    Rows are appended alongside older versions, so an upsert writes no more than its batch. Each
    monthly partition is compacted every few upserts.
    """

    def upsert(feed: Feed, events: DataFrame) -> AppendResult:
        deduplicate = (
            partial(current_purchases, policy=policy)
            if feed is PURCHASE
            else partial(current, feed=feed)
        )
        table = get_state_table(feed)
        appended = snapshot.append(table, deduplicate(events))
        snapshot.compact(table, deduplicate)
        return appended

    return run_concurrently(
        snapshot.spark, [partial(upsert, feed, events) for feed, events in batch]
    )


def filter_by_purchase_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose purchase key is in `keys`, using a null-safe semi join."""
    return join_null_safe(df, keys.select(*PURCHASE.key), PURCHASE.key, "left_semi")


def union_stored_versions(
    batch_df: DataFrame, stored_df: DataFrame, additional_keys: DataFrame
) -> DataFrame:
    """Union a batch of purchases with the stored rows matching its keys or `additional_keys`, including null keys.

    A null-safe join would partition by derived expressions. The window shuffles once on the key itself,
    so downstream deduplication and joins on that key need no further shuffle.
    """
    affected_df = concat(
        [batch_df, additional_keys.select(*PURCHASE.key, F.lit(True).alias("key_only"))]
    )
    return (
        concat([stored_df, affected_df.withColumn("mentioned", F.lit(True))])
        .withColumn(
            "mentioned", F.bool_or("mentioned").over(Window.partitionBy(*PURCHASE.key))
        )
        .where(F.col("mentioned") & F.col("key_only").isNull())
        .select(*stored_df.columns)
    )


def can_broadcast(key_count: int) -> bool:
    """Return whether `key_count` is within the broadcast threshold."""
    return key_count <= _MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if `key_count` is within the threshold, to avoid shuffling the stored side of a join."""
    return F.broadcast(keys) if can_broadcast(key_count) else keys
