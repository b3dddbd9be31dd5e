"""Jobs that publish new gold date partitions. Published partitions are never modified."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import DATE, DOUBLE, LONG, STRING, Bronze, build_schema
from tallylake.functions import money
from tallylake.jobs.hourly import HourlyMerge
from tallylake.jobs.incremental import SilverStore
from tallylake.jobs.silver import SilverNotReady, read_silver, require_validated
from tallylake.operators.joins import concat
from tallylake.periods import Period, to_utc, yesterday
from tallylake.plans.gold import EXCLUDED_STATUSES, build_gold, counts_toward_gmv
from tallylake.plans.replay import daily_adjustments, replay_first_publications
from tallylake.plans.silver import SILVER_SCHEMA
from tallylake.sources.gold_partitions import GOLD_SCHEMA, GoldFolder, PublishResult

log = logging.getLogger(__name__)

CATCH_UP_SCHEMA = build_schema(
    date=DATE, subsidiary=STRING, gmv=DOUBLE, published_on=DATE
)
VALIDATED_SCHEMA = build_schema(
    date=DATE, subsidiary=STRING, gmv=DOUBLE, held_value=DOUBLE, held_purchases=LONG
)
JOURNAL_SCHEMA = build_schema(
    booked_on=DATE,
    date=DATE,
    subsidiary=STRING,
    purchases_change=LONG,
    gmv_change=DOUBLE,
)


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    period: Period,
    *,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
    silver_since: datetime | None = None,
) -> PublishResult:
    """Publish gold from stored silver for the dates in `period` that have sales and no committed partition.

    This also backfills partitions that were deleted for reprocessing or only partially written.
    If `silver_since` is set, a silver table completed before that time is rejected as stale.
    """

    def build_partitions(dates: list[date]) -> DataFrame:
        return build_gold(
            read_silver(spark, silver_dir, silver_since, dates), period, excluded
        )

    return _log_publication(
        GoldFolder(spark, gold_dir).publish_missing(period, build_partitions)
    )


def run_scheduled_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    start_date: date,
    run_time: datetime,
    allow_stale: bool = False,
) -> PublishResult:
    """Publish daily gold from hourly silver, from `start_date` through the day before `run_time`.

    Published dates are immutable, so the job raises `SilverNotReady` unless `allow_stale` is set or an
    hourly run for `run_time` or later has completed. Each row stores its publication date in `published_on`.
    """
    run_time, hourly_job = to_utc(run_time), HourlyMerge(SilverStore(spark, silver_dir))
    has_started, has_completed = (
        cutoff is not None and cutoff >= run_time
        for cutoff in (hourly_job.last_started(), hourly_job.last_completed())
    )
    if not has_completed and not allow_stale:
        reason = f"the silver run of {run_time:%Y-%m-%d %H:%M} {'did not complete' if has_started else 'never started'}"
        log.warning("Refused to publish gold: %s", reason)
        raise SilverNotReady(reason)
    period = Period(start_date, yesterday(run_time))

    def build_partitions(dates: list[date]) -> DataFrame:
        gmv_df = build_gold(read_silver(spark, silver_dir, released_on=dates), period)
        return gmv_df.withColumn("published_on", F.lit(run_time.date()))

    return _log_publication(
        GoldFolder(spark, gold_dir, CATCH_UP_SCHEMA).publish_missing(
            period, build_partitions
        )
    )


def update_gmv_journal(
    bronze: Bronze, journal_dir: str, booking_period: Period, start_date: date
) -> PublishResult:
    """Append the daily GMV adjustments in `booking_period` to the journal, for release dates from `start_date`.

    Existing booking dates are left unchanged, so a rerun writes only the missing ones. Summing a
    group's adjustments through any date gives its totals as of that date.
    """

    def build_entries(missing_dates: list[date]) -> DataFrame:
        replay_period = Period(
            min(missing_dates, default=booking_period.end), booking_period.end
        )
        return daily_adjustments(bronze, replay_period, start_date).where(
            F.col("booked_on").isin(*missing_dates)
        )

    return _log_publication(
        journal(bronze.purchases.sparkSession, journal_dir).publish_missing(
            booking_period, build_entries
        )
    )


def journal(spark: SparkSession, journal_dir: str) -> GoldFolder:
    """Return the table written by `update_gmv_journal`, with one partition per day that has changes."""
    return GoldFolder(spark, journal_dir, JOURNAL_SCHEMA, day_column="booked_on")


def catch_up_gold(
    bronze: Bronze, gold_dir: str, run_period: Period, start_date: date
) -> PublishResult:
    """Backfill gold by replaying the daily runs in `run_period`, for release dates from `start_date`.

    Each date gets its GMV as of its first run. The feeds are read once for all runs.
    """
    gmv_df = replay_first_publications(
        bronze, Period(start_date, run_period.end - timedelta(days=1)), run_period
    )
    return _log_publication(
        GoldFolder(gmv_df.sparkSession, gold_dir, CATCH_UP_SCHEMA).publish(gmv_df)
    )


def run_validated_gold(
    spark: SparkSession,
    silver_dir: str,
    quarantine_dir: str,
    gold_dir: str,
    period: Period,
) -> PublishResult:
    """Publish the GMV of valid purchases along with the value and count of quarantined purchases."""
    require_validated(spark, silver_dir)
    is_quarantined = F.col("held")
    amount = F.col("purchase_total_value")

    def build_partitions(dates: list[date]) -> DataFrame:
        valid_df = read_silver(spark, silver_dir, released_on=dates).withColumn(
            "held", F.lit(False)
        )
        quarantined_df = (
            spark.read.schema(SILVER_SCHEMA)
            .parquet(quarantine_dir)
            .withColumn("held", F.lit(True))
        )
        return (
            concat([valid_df, quarantined_df.where(F.col("release_date").isin(*dates))])
            .where(counts_toward_gmv(period))
            .groupBy(F.col("release_date").alias("date"), "subsidiary")
            .agg(
                money.total_or_zero(F.when(~is_quarantined, amount)).alias("gmv"),
                money.total_or_zero(F.when(is_quarantined, amount)).alias("held_value"),
                F.count_if(is_quarantined).alias("held_purchases"),
            )
        )

    return _log_publication(
        GoldFolder(spark, gold_dir, VALIDATED_SCHEMA).publish_missing(
            period, build_partitions
        )
    )


def import_gold(spark: SparkSession, source_dir: str, gold_dir: str) -> PublishResult:
    """Import daily GMV unchanged from Parquet files that store `date` as a non-partition column.

    Files are discovered recursively, so paths such as `2026-01-31/data.parquet` are supported.
    """
    gmv_df = spark.read.schema(GOLD_SCHEMA).parquet(
        source_dir, recursiveFileLookup=True
    )
    return _log_publication(GoldFolder(spark, gold_dir).publish(gmv_df))


def _log_publication(result: PublishResult) -> PublishResult:
    log.info(
        "Published %d dates; gold holds %d rows", len(result.dates), result.gold_rows
    )
    return result
