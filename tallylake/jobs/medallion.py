"""The end-to-end daily pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallylake.jobs.gold import run_gold
from tallylake.jobs.silver import run_silver
from tallylake.periods import Period, yesterday
from tallylake.plans.gold import EXCLUDED_STATUSES, GOLD_TABLE
from tallylake.plans.silver import LATEST_ARRIVAL_POLICY, VersionPolicy
from tallylake.sources.csv_feeds import NO_HINTS, CsvHints


def run_medallion(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    start: date,
    now: datetime | None = None,
    *,
    policy: VersionPolicy = LATEST_ARRIVAL_POLICY,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
    hints: CsvHints = NO_HINTS,
) -> dict[str, int]:
    """Rebuild silver from the CSV feeds, then publish gold from `start` through yesterday.

    Yesterday is the day before `now` in the business time zone. Gold runs only if silver succeeded.
    Returns the row count of every table.
    """
    period = Period(start, yesterday(now))
    counts = run_silver(spark, bronze_dir, silver_dir, policy, hints)
    return counts | {
        GOLD_TABLE: run_gold(
            spark, silver_dir, gold_dir, period, excluded=excluded
        ).gold_rows
    }
