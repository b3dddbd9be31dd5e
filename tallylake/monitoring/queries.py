"""Run the monitors on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.feeds import PURCHASE
from tallylake.monitoring import revenue, timeliness, volume
from tallylake.operators.sketches import find_heavy_hitters
from tallylake.periods import REPORTING_PERIOD, Period, yesterday
from tallylake.plans.gold import diff_gold, gold_from_bronze
from tallylake.plans.replay import sales_by_age
from tallylake.plans.silver import bronze_as_of, current_purchases
from tallylake.sources.tables import read_bronze, read_feed


def layer_row_counts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count the rows in the three bronze feeds and in the silver and gold tables."""
    return volume.count_rows_per_layer(read_bronze(spark, data_dir), period)


def monitor_row_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    max_drop: float = 0.5,
) -> DataFrame:
    """Compare each feed's daily row count to its historical average for the same weekday."""
    return volume.compare_volume_to_weekday_average(
        read_bronze(spark, data_dir), period, max_drop
    )


def monitor_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases with no matching item or no matching extra info, per order date."""
    return volume.join_coverage(read_bronze(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find hot keys among purchase, buyer and producer IDs, such as a record stuck in a retry loop."""
    purchases = read_feed(spark, data_dir, PURCHASE)
    hot_keys = find_heavy_hitters(
        purchases, ["purchase_id", "buyer_id", "producer_id"], min_share
    )
    return hot_keys.withColumnsRenamed(
        {"value": "id_value", "row_count": "estimated_rows"}
    )


def monitor_freshness(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Classify each date's partition as on time, late or missing relative to its publication deadline."""
    return timeliness.freshness(read_feed(spark, data_dir, PURCHASE), period)


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ingestion gaps longer than an hour in each feed."""
    return timeliness.find_delivery_gaps(read_bronze(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by days from business date to arrival, to help size the backfill window."""
    return timeliness.lag_histogram(read_feed(spark, data_dir, PURCHASE))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the lag from order date to arrival, per producer."""
    return timeliness.lag_quantiles(read_feed(spark, data_dir, PURCHASE))


def monitor_gmv(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare each subsidiary's daily GMV to its 7-day and 30-day moving averages."""
    return revenue.compare_gmv_to_moving_averages(
        gold_from_bronze(read_bronze(spark, data_dir), period)
    )


def gmv_change_drivers(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the five producers with the largest week-over-week GMV change for each day."""
    return revenue.biggest_movers(
        current_purchases(read_feed(spark, data_dir, PURCHASE)), period
    )


def gmv_restatements(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    ages: Sequence[int] = (1, 3, 7, 15, 30),
) -> DataFrame:
    """Return each day's GMV as of N days later, for each N in `ages`."""
    return sales_by_age(read_bronze(spark, data_dir), period, ages)


def stale_partitions(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2026, 3, 1, 9),
    start: date = REPORTING_PERIOD.start,
) -> DataFrame:
    """Return the gold figures that later events have changed since the run at `published_at`."""
    bronze = read_bronze(spark, data_dir)
    period = Period(start, yesterday(published_at))
    published_gold = gold_from_bronze(bronze_as_of(bronze, published_at), period)
    return diff_gold(published_gold, gold_from_bronze(bronze, period))
