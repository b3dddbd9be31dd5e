"""Queries for silver, gold and their intermediate steps over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, EXTRA_INFO, ITEM, PURCHASE
from tallylake.operators import versions
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans import gold, history, silver
from tallylake.plans.producers import with_owner
from tallylake.sources.tables import (
    read_bronze,
    read_export,
    read_feed,
    read_producer_ranges,
    read_table,
)


def daily_gmv(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute GMV per release date and subsidiary from the raw feeds, sorted for reporting."""
    return gold.sort_for_report(
        gold.gold_from_bronze(read_bronze(spark, data_dir), period)
    )


def sort_gmv(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return daily GMV and purchase counts, sorted by date and then subsidiary with nulls last."""
    purchases = silver.purchases_by_subsidiary(read_bronze(spark, data_dir))
    return gold.sort_for_report(gold.daily_sales(purchases, period))


def distinct_dates(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the dates that have sales and therefore a gold partition."""
    eligible_purchases = latest_purchase(spark, data_dir).where(
        gold.counts_toward_gmv(period)
    )
    return (
        eligible_purchases.select(F.col("release_date").alias("date"))
        .distinct()
        .orderBy("date")
    )


def purchase_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: the latest version of each purchase with its latest item and subsidiary."""
    return silver.build_silver(read_bronze(spark, data_dir)).select(
        *silver.SILVER_SCHEMA.names
    )


def dedup_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with one row per purchase id, even if the id appears in several partitions."""
    return silver.build_silver(
        read_bronze(spark, data_dir), silver.VersionPolicy(unique_ids=True)
    )


def latest_by_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by lifecycle stage, so a late-arriving event cannot revert a more advanced status."""
    return silver.build_silver(
        read_bronze(spark, data_dir), silver.VersionPolicy(by_lifecycle=True)
    )


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 16, 9)
) -> DataFrame:
    """Build silver as of `cutoff` to reproduce an earlier report."""
    return silver.build_silver(
        silver.bronze_as_of(read_bronze(spark, data_dir), cutoff)
    )


def latest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each purchase."""
    return silver.current_purchases(read_feed(spark, data_dir, PURCHASE))


def latest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each item."""
    return silver.current(read_feed(spark, data_dir, ITEM), ITEM)


def latest_extra_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extra info for each purchase."""
    return silver.current(read_feed(spark, data_dir, EXTRA_INFO), EXTRA_INFO)


def latest_by_key(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    keys: Sequence[str] = ("user_id",),
    order_by: Sequence[str] = ("ts",),
) -> DataFrame:
    """Return the latest row per key from any event table."""
    return versions.latest_by_key(read_table(spark, data_dir, table), keys, order_by)


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all versions of each purchase. Rank 1 is the version that silver keeps."""
    return versions.rank_versions(
        read_feed(spark, data_dir, PURCHASE), PURCHASE.key, [ARRIVAL_TIME]
    )


def join_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchases with their product, quantity and unit price."""
    return silver.with_item(
        latest_purchase(spark, data_dir), latest_item(spark, data_dir)
    )


def join_extra_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchases with their subsidiary."""
    return silver.purchases_by_subsidiary(read_bronze(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that gold needs from current purchases, using gold's column names."""
    return join_extra_info(spark, data_dir).select(
        *PURCHASE.key,
        F.col("release_date").alias("date"),
        "subsidiary",
        "purchase_status",
        "purchase_total_value",
    )


def filter_released(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchases whose payment has been released."""
    return latest_purchase(spark, data_dir).where(gold.is_released())


def filter_status(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = gold.EXCLUDED_STATUSES
) -> DataFrame:
    """Return current purchases with a status that counts toward GMV."""
    return latest_purchase(spark, data_dir).where(gold.has_counted_status(excluded))


def filter_date_range(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return current purchases released within `period`."""
    return latest_purchase(spark, data_dir).where(period.holds("release_date"))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validity interval per state of each purchase."""
    return history.build_purchase_history(read_feed(spark, data_dir, PURCHASE))


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase event with its item and subsidiary as of its arrival time."""
    return history.enrich_purchase_events(read_bronze(spark, data_dir))


def lookup_by_range(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Match each exported purchase to the producer whose id range contains its product."""
    products = read_export(spark, data_dir).select("purchase_id", "product_id")
    return with_owner(products, read_producer_ranges(spark, data_dir), strict=strict)
