"""Derived date and monetary columns for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, ITEM, MAX_RELEASE_DAYS, PURCHASE
from tallylake.functions import purchases, time
from tallylake.periods import GOLD_RUN_HOUR
from tallylake.sources.tables import read_feed


def previous_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day before each purchase event's arrival, in the business time zone."""
    previous_day = time.previous_local_day(ARRIVAL_TIME).alias("previous_local_day")
    return read_feed(spark, data_dir, PURCHASE).select(
        *PURCHASE.key, ARRIVAL_TIME, previous_day
    )


def month_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each purchase event's expected lake partition (yyyymm) from its order date."""
    order_month = time.month_key("order_date").alias("order_month")
    return read_feed(spark, data_dir, PURCHASE).select(
        *PURCHASE.key, "order_date", order_month
    )


def arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase feed with each arrival date recomputed from the arrival time."""
    return read_feed(spark, data_dir, PURCHASE).withColumns(
        purchases.arrival_columns(F.col(ARRIVAL_TIME))
    )


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase event's payment release deadline and the days from order to release."""
    return read_feed(spark, data_dir, PURCHASE).select(
        *PURCHASE.key,
        F.date_add("order_date", MAX_RELEASE_DAYS).alias("release_due"),
        F.datediff("release_date", "order_date").alias("days_to_release"),
    )


def shift_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of the first gold run that covers each purchase event's release date."""
    first_run_time = time.add_minutes(
        F.col("release_date"), time.MINUTES_PER_DAY + GOLD_RUN_HOUR * 60
    )
    return read_feed(spark, data_dir, PURCHASE).select(
        *PURCHASE.key, ARRIVAL_TIME, first_run_time.alias("first_gold_run")
    )


def latest_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later of the order and release dates for each purchase event."""
    return read_feed(spark, data_dir, PURCHASE).select(
        *PURCHASE.key, purchases.business_date().alias("business_date")
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity times unit price for each item event."""
    return read_feed(spark, data_dir, ITEM).select(
        *ITEM.key, ARRIVAL_TIME, purchases.line_total().alias("line_total")
    )
