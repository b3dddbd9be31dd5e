"""Jobs that fully rebuild the silver table from bronze.

The table is partitioned by release month, so gold jobs read only the months with unpublished dates.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.feeds import BRONZE_FEEDS, LONG, Bronze
from tallylake.functions.time import month_key, is_in_dates
from tallylake.jobs.hourly import HourlyMerge
from tallylake.jobs.incremental import SilverStore
from tallylake.periods import to_utc
from tallylake.plans.silver import (
    LATEST_ARRIVAL_POLICY,
    SILVER_SCHEMA,
    SILVER_TABLE,
    VersionPolicy,
    build_silver,
)
from tallylake.quality.rules import silver_rules, split_by_rules
from tallylake.session import cached
from tallylake.sources import files
from tallylake.sources.csv_feeds import NO_HINTS, CsvHints, read_csv_bronze
from tallylake.sources.snapshots import storage_month
from tallylake.sources.tables import replace_parquet

log = logging.getLogger(__name__)

RELEASE_MONTH = "release_month"
PARTITIONED_SILVER_SCHEMA = StructType(
    [*SILVER_SCHEMA, StructField(RELEASE_MONTH, LONG)]
)


class SilverNotReady(RuntimeError):
    """Raised when the silver table is missing, partially written or stale."""


def run_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    policy: VersionPolicy = LATEST_ARRIVAL_POLICY,
    hints: CsvHints = NO_HINTS,
) -> dict[str, int]:
    """Rebuild silver from the three CSV feeds and return the row count of each table.

    A missing feed or a malformed value fails the job.
    """
    return store_silver(read_csv_bronze(spark, bronze_dir, hints), silver_dir, policy)


def store_silver(
    bronze: Bronze, silver_dir: str, policy: VersionPolicy = LATEST_ARRIVAL_POLICY
) -> dict[str, int]:
    """Rebuild silver from the given feeds and return the row counts observed during the write."""
    observations = {feed.name: Observation() for feed in BRONZE_FEEDS}
    observed_bronze = Bronze(
        *(
            df.observe(observations[feed.name], F.count("*").alias("rows"))
            for feed, df in bronze.by_feed()
        )
    )
    silver_count = _replace_silver(
        build_silver(observed_bronze, policy).select(*SILVER_SCHEMA.names), silver_dir
    )
    counts = {
        feed.name: _get_observed_row_count(observations[feed.name], df)
        for feed, df in bronze.by_feed()
    } | {SILVER_TABLE: silver_count}
    log.info("Rebuilt silver: %s", counts)
    return counts


def store_validated_silver(
    bronze: Bronze,
    silver_dir: str,
    quarantine_dir: str,
    policy: VersionPolicy = LATEST_ARRIVAL_POLICY,
) -> dict[str, int]:
    """Overwrite silver with valid purchases and quarantine with invalid ones; return both row counts.

    Only current versions are validated, so an invalid purchase never falls back to an older, valid version.
    The run is logged as started before either write and as completed after both. Readers reject silver
    in between, so they cannot combine the new quarantine with the old silver.
    """
    spark = bronze.purchases.sparkSession
    files.require_replaceable(spark, silver_dir, [RELEASE_MONTH])
    _get_rebuild_log(spark, silver_dir).append(state="started")
    with cached(build_silver(bronze, policy)) as silver:
        valid_df, invalid_df = split_by_rules(silver, silver_rules())
        quarantine_count = replace_parquet(invalid_df, quarantine_dir)
        counts = {
            SILVER_TABLE: _replace_silver(valid_df, silver_dir),
            "quarantine": quarantine_count,
        }
    _get_rebuild_log(spark, silver_dir).append(state="completed", **counts)
    log.info("Rebuilt validated silver: %s", counts)
    return counts


def read_silver(
    spark: SparkSession,
    silver_dir: str,
    completed_since: datetime | None = None,
    released_on: Collection[date] | None = None,
) -> DataFrame:
    """Read silver, requiring a completed rebuild or merge no older than `completed_since`, if given.

    If `released_on` is given, return only the purchases released on those dates.
    """
    success_marker = f"{silver_dir}/_SUCCESS"
    store = SilverStore(spark, silver_dir)
    is_rebuilt = files.exists(spark, success_marker)
    state = _get_rebuild_log(spark, silver_dir).last().get("state")
    if state == "started" or (state and not is_rebuilt):
        raise SilverNotReady(f"the last silver run in {silver_dir} did not complete")
    merge_times = filter(
        None, (store.last_merged_at(), HourlyMerge(store).last_completed())
    )
    completed_at = (
        files.modified_at(spark, success_marker)
        if is_rebuilt
        else max(merge_times, default=None)
    )
    if completed_at is None:
        raise SilverNotReady(f"no completed silver run in {silver_dir}")
    if completed_since is not None and completed_at < to_utc(completed_since):
        raise SilverNotReady(
            f"no silver run has completed in {silver_dir} since {completed_since}"
        )

    silver = (
        _read_months(spark, silver_dir, released_on) if is_rebuilt else store.read()
    )
    if released_on is not None:
        silver = silver.where(is_in_dates("release_date", released_on))
    return silver.select(*SILVER_SCHEMA.names)


def require_validated(spark: SparkSession, silver_dir: str) -> None:
    """Raise `SilverNotReady` unless a validated rebuild finished writing both silver and quarantine."""
    if _get_rebuild_log(spark, silver_dir).last().get("state") != "completed":
        raise SilverNotReady(f"no completed run with validation in {silver_dir}")


def _get_rebuild_log(spark: SparkSession, silver_dir: str) -> files.RunLog:
    return files.RunLog(spark, f"{silver_dir}/_runs")


def _release_month(release_date: Column) -> Column:
    return storage_month(month_key(release_date))


def _replace_silver(silver: DataFrame, silver_dir: str) -> int:
    """Overwrite silver, rebalancing to avoid skew from large months and the many unreleased purchases."""
    with_month_df = silver.withColumn(
        RELEASE_MONTH, _release_month(F.col("release_date"))
    )
    return replace_parquet(
        with_month_df.hint("rebalance", RELEASE_MONTH), silver_dir, [RELEASE_MONTH]
    )


def _read_months(
    spark: SparkSession, silver_dir: str, dates: Collection[date] | None
) -> DataFrame:
    silver = spark.read.schema(PARTITIONED_SILVER_SCHEMA).parquet(silver_dir)
    if dates is None:
        return silver
    months = [
        _release_month(F.lit(month_start))
        for month_start in {day.replace(day=1) for day in dates}
    ]
    # The month is null only if the table was written unpartitioned.
    return silver.where(
        F.col(RELEASE_MONTH).isNull() | F.col(RELEASE_MONTH).isin(*months)
    )


def _get_observed_row_count(observation: Observation, df: DataFrame) -> int:
    try:
        return observation.get["rows"]
    except Py4JJavaError:
        # When a feed is empty, Spark eliminates joins from the plan at runtime, along with their observations.
        return df.count()
