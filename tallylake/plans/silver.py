"""Silver: the current version of each purchase, with its current item and subsidiary."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallylake.feeds import (
    ARRIVAL_TIME,
    DATE,
    DOUBLE,
    EXTRA_INFO,
    ITEM,
    LONG,
    TIMESTAMP_NTZ,
    PURCHASE,
    STRING,
    Bronze,
    Feed,
    build_schema,
)
from tallylake.functions.purchases import arrived_before, lifecycle_rank
from tallylake.operators.joins import lookup
from tallylake.operators.versions import latest_by_key

SILVER_TABLE = "purchase_clean"

# Silver schema with the full composite key, as stored by the incremental jobs.
KEYED_SILVER_SCHEMA = build_schema(
    purchase_id=LONG,
    purchase_partition=LONG,
    buyer_id=LONG,
    producer_id=LONG,
    prod_item_id=LONG,
    order_date=DATE,
    release_date=DATE,
    purchase_status=STRING,
    purchase_total_value=DOUBLE,
    product_id=LONG,
    item_quantity=LONG,
    purchase_value=DOUBLE,
    subsidiary=STRING,
    transaction_datetime=TIMESTAMP_NTZ,
    transaction_date=DATE,
)
SILVER_SCHEMA = StructType(
    [field for field in KEYED_SILVER_SCHEMA if field.name != PURCHASE.partition]
)


@dataclass(frozen=True)
class VersionPolicy:
    """Policy for selecting the current version of a purchase. Defaults to the latest arrival.

    By default, a late-arriving start event can roll back a paid purchase, and a purchase resent under
    another partition appears twice. `by_lifecycle` ranks versions by lifecycle stage before arrival
    time, and `unique_ids` deduplicates by purchase id across partitions.
    """

    by_lifecycle: bool = False
    unique_ids: bool = False


LATEST_ARRIVAL_POLICY = VersionPolicy()


def current(events: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest version of each record in a feed. The entire row is kept, including nulls."""
    return latest_by_key(events.select(*feed.columns), feed.key, [ARRIVAL_TIME])


def current_purchases(
    events: DataFrame, policy: VersionPolicy = LATEST_ARRIVAL_POLICY
) -> DataFrame:
    """Return the current version of each purchase. Filter afterwards, as filtering first can select stale versions."""
    keys = ["purchase_id"] if policy.unique_ids else PURCHASE.key
    events = events.select(*PURCHASE.columns)
    if policy.by_lifecycle:
        return latest_by_key(
            events.withColumn("stage", lifecycle_rank()), keys, ["stage", ARRIVAL_TIME]
        ).drop("stage")
    return latest_by_key(events, keys, [ARRIVAL_TIME])


def with_subsidiary(purchases: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Add `subsidiary` to current purchases from current extra info, or null if there is no match."""
    return purchases.join(
        extra_info.select(*EXTRA_INFO.key, "subsidiary"), list(EXTRA_INFO.key), "left"
    )


def with_item(purchases: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Add product, quantity and unit price from current items. The join is many-to-one."""
    return lookup(
        purchases,
        items.select(*ITEM.key, "product_id", "item_quantity", "purchase_value"),
        ITEM.key,
        how,
    )


def build_silver(
    bronze: Bronze, policy: VersionPolicy = LATEST_ARRIVAL_POLICY
) -> DataFrame:
    """Build silver by deduplicating each raw feed independently and joining the current versions."""
    purchases = current_purchases(bronze.purchases, policy)
    return join_current(
        Bronze(
            purchases,
            current(bronze.items, ITEM),
            current(bronze.extra_info, EXTRA_INFO),
        )
    )


def join_current(current_feeds: Bronze) -> DataFrame:
    """Build silver from feeds already deduplicated to one row per key.

    Extra info is joined first because it shares the purchase key and needs no additional shuffle.
    """
    joined = with_item(
        with_subsidiary(current_feeds.purchases, current_feeds.extra_info),
        current_feeds.items,
    )
    return joined.select(*KEYED_SILVER_SCHEMA.names)


def purchases_by_subsidiary(
    bronze: Bronze, policy: VersionPolicy = LATEST_ARRIVAL_POLICY
) -> DataFrame:
    """Build silver without the item columns, which avoids reading and joining the item feed."""
    return with_subsidiary(
        current_purchases(bronze.purchases, policy),
        current(bronze.extra_info, EXTRA_INFO),
    )


def bronze_as_of(bronze: Bronze, cutoff: datetime) -> Bronze:
    """Filter the feeds to the rows visible to a job starting at `cutoff` (UTC)."""
    return bronze.map(lambda events: events.where(arrived_before(cutoff)))
