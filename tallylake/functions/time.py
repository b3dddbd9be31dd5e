"""Date and time arithmetic on timestamps without a time zone (`timestamp_ntz`).

This module avoids `date_trunc` and `timestamp_diff` because they convert through the session time
zone and give incorrect results around daylight saving time transitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.periods import BUSINESS_ZONE, to_utc

MINUTES_PER_DAY = 24 * 60


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Timezone-aware values are converted to UTC."""
    return F.lit(to_utc(value).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_key(date_col: Column | str) -> Column:
    """Return a date's month as a yyyymm integer, the lake's partition key format."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("long")


def add_minutes(start: Column, minutes: Column | int) -> Column:
    """Add whole minutes to a timestamp or a date. Dates are treated as midnight at the start of the day."""
    return start.cast("timestamp_ntz") + F.make_dt_interval(
        mins=F.lit(minutes).cast("int")
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_minutes(F.to_date(timestamp), F.hour(timestamp) * 60)


def minutes_since_midnight(start_date: Column | str, timestamp: Column | str) -> Column:
    """Return minutes from the start of `start_date` to `timestamp`, rounded down; negative before that date."""
    whole_days = F.datediff(F.to_date(timestamp), start_date).cast("long")
    return whole_days * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)


def interval_to_minutes(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional minutes."""
    return interval.cast("decimal(20,6)").cast("double") / 60


def previous_local_day(
    utc_timestamp: Column | str, time_zone: str = BUSINESS_ZONE
) -> Column:
    """Return the last complete day in `time_zone` as of a UTC timestamp."""
    return F.date_sub(
        F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)), 1
    )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return whether a date column is in `dates`. Unlike `isin`, this takes one JVM call for any number of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)
