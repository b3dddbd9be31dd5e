"""Business report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import lifecycle, revenue
from tallylake.feeds import COST, PURCHASE
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans.silver import (
    build_silver,
    current,
    current_purchases,
    purchases_by_subsidiary,
)
from tallylake.sources.tables import read_bronze, read_feed


def gmv_rule_comparison(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare daily GMV as published, without refunds, by lifecycle order and with unique purchase ids."""
    return revenue.compute_gmv_by_rule_variant(
        read_feed(spark, data_dir, PURCHASE), period
    )


def net_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return daily GMV per subsidiary, net of refunds, VAT and installment costs."""
    costs = current(read_feed(spark, data_dir, COST), COST)
    return revenue.compute_net_revenue(
        purchases_by_subsidiary(read_bronze(spark, data_dir)), costs, period
    )


def top_products(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top ten products by GMV for each month and subsidiary."""
    return revenue.get_best_selling_products(
        build_silver(read_bronze(spark, data_dir)), period
    )


def producer_ledger(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each producer's GMV-eligible purchases, numbered in release order, with running GMV."""
    return revenue.build_producer_statements(
        current_purchases(read_feed(spark, data_dir, PURCHASE)), period
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV by cohort, the month of each buyer's first GMV-eligible purchase."""
    return revenue.compute_cohort_sales(
        current_purchases(read_feed(spark, data_dir, PURCHASE))
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate distinct paying buyers per day and over the trailing 7 and 30 days."""
    return revenue.estimate_active_buyers(
        current_purchases(read_feed(spark, data_dir, PURCHASE)), period
    )


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per order date that were ever paid, cancelled or refunded."""
    return lifecycle.get_status_funnel(read_feed(spark, data_dir, PURCHASE))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of status transitions, based on arrival order."""
    return lifecycle.transitions(read_feed(spark, data_dir, PURCHASE))


def linked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchases by shared items to detect retried checkouts that were paid twice."""
    return lifecycle.find_retry_groups(read_feed(spark, data_dir, PURCHASE))
