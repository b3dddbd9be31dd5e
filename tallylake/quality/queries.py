"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import BRONZE_FEEDS, COST, PURCHASE
from tallylake.functions.money import HALF_CENT
from tallylake.operators.joins import concat
from tallylake.operators.statistics import sigma_clipped_stats, profile_columns
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans.silver import current_purchases
from tallylake.quality import audits, checks
from tallylake.sources.landing import audit_files
from tallylake.sources.tables import (
    read_bronze,
    read_feed,
    read_landed_files,
    read_producer_ranges,
)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase events with a missing buyer, producer or total, per arrival date."""
    return checks.count_missing_fields_by_day(read_feed(spark, data_dir, PURCHASE))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses, quantities and subsidiaries that are outside their allowed values."""
    return checks.find_domain_violations(read_bronze(spark, data_dir))


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchases whose total differs from quantity times unit price."""
    return checks.find_total_mismatches(read_bronze(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, returning keys present in one feed but missing from another."""
    return checks.find_dangling_keys(read_bronze(spark, data_dir))


def check_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with no start event, a refund without approval, or a release date while unpaid."""
    return checks.find_lifecycle_violations(read_feed(spark, data_dir, PURCHASE))


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase events with an inconsistent partition, arrival date or release date."""
    return checks.find_inconsistent_dates(read_feed(spark, data_dir, PURCHASE))


def check_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchases attributed to a producer that does not own the product."""
    return checks.find_producer_mismatches(
        read_bronze(spark, data_dir), read_producer_ranges(spark, data_dir)
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with different versions that are tied on arrival time."""
    return checks.find_conflicting_versions(read_bronze(spark, data_dir))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is empty, is a duplicate delivery or has schema drift in its header."""
    return audit_files(read_landed_files(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every feed: null count, distinct count and frequency of the most common value."""
    return concat(
        profile_columns(read_feed(spark, data_dir, feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in (*BRONZE_FEEDS, COST)
    )


def scenario_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases affected by a duplicate, a correction or a late arrival."""
    return audits.scenario_shares(
        audits.label_fault_scenarios(read_feed(spark, data_dir, PURCHASE))
    )


def late_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid purchases removed from GMV by a late-arriving start event, with the value lost."""
    return audits.find_rolled_back_purchases(read_feed(spark, data_dir, PURCHASE))


def gmv_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Summarize all raw purchase rows by outcome: superseded, excluded (with the reason), or counted in GMV."""
    return audits.summarize_row_outcomes(read_feed(spark, data_dir, PURCHASE), period)


def producer_total_limits(
    spark: SparkSession, data_dir: str, deviations: float = 3, max_passes: int = 5
) -> DataFrame:
    """Return each producer's range of purchase totals after removing outliers by sigma clipping."""
    purchases = current_purchases(read_feed(spark, data_dir, PURCHASE))
    summary = sigma_clipped_stats(
        purchases,
        "producer_id",
        "purchase_total_value",
        deviations=deviations,
        slack=HALF_CENT,
        max_passes=max_passes,
    )
    return summary.select(
        "producer_id",
        F.col("count").alias("purchases"),
        (F.col("count") - F.col("kept")).alias("outliers"),
        *(F.col(name).alias(f"{name}_kept") for name in ("lowest", "highest", "mean")),
    )
