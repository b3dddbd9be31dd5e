"""Date ranges, business time zone and schedule helpers for the daily jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/Sao_Paulo"

# The hour, in UTC, at which the daily gold run starts.
GOLD_RUN_HOUR = 9

# The hour, in the business time zone, by which the previous day must be published.
DEADLINE_HOUR = 12


@dataclass(frozen=True)
class Period:
    """An inclusive date range. It is empty if `end` is before `start`."""

    start: date
    end: date

    def holds(self, column: str) -> Column:
        """Return whether a date column falls within the period, or null for a null date."""
        return F.col(column).between(self.start, self.end)

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def over_at(self, zone: str = BUSINESS_ZONE) -> datetime:
        """Return the exclusive end timestamp: midnight after the last day in `zone`."""
        return datetime.combine(self.end + timedelta(days=1), time.min, ZoneInfo(zone))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per day in the `date` column."""
        offsets = spark.range(len(self.days()), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias("date")
        )


# Default release date range for reports.
REPORTING_PERIOD = Period(date(2026, 1, 1), date(2026, 3, 31))


def yesterday(now: datetime | None = None, zone: str = BUSINESS_ZONE) -> date:
    """Return the last complete day in `zone`."""
    return to_utc(now).astimezone(ZoneInfo(zone)).date() - timedelta(days=1)


def latest_due_date(now: datetime | None = None, zone: str = BUSINESS_ZONE) -> date:
    """Return the latest date whose publication deadline has passed."""
    before_deadline = to_utc(now).astimezone(ZoneInfo(zone)).hour < DEADLINE_HOUR
    return yesterday(now, zone) - timedelta(days=1 if before_deadline else 0)


def to_utc(timestamp: datetime | None = None) -> datetime:
    """Convert `timestamp` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return (
        timestamp.replace(tzinfo=timezone.utc)
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc)
    )
