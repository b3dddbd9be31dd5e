"""Purchase business rules as column expressions over the feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.feeds import (
    APPROVED,
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    CANCELLED,
    REFUNDED,
    STATUSES,
)
from tallylake.functions.time import timestamp_ntz_literal


def has_status(*statuses: str) -> Column:
    """Return whether the status exactly matches one of `statuses`; null for a null status."""
    return F.col("purchase_status").isin(*statuses)


def is_paid() -> Column:
    """Return whether the purchase is approved or refunded (a refund implies an earlier approval)."""
    return has_status(APPROVED, REFUNDED)


def is_decided() -> Column:
    """Return whether the purchase is approved, cancelled or refunded."""
    return has_status(APPROVED, CANCELLED, REFUNDED)


def lifecycle_rank() -> Column:
    """Return the status's position in the lifecycle: 1 to 4, 0 if unrecognized, or null for a null status."""
    return F.array_position(F.lit(list(STATUSES)), F.col("purchase_status"))


def business_date() -> Column:
    """Return the later of the order and release dates, ignoring nulls."""
    return F.greatest("order_date", "release_date")


def line_total() -> Column:
    """Compute the expected purchase total as quantity times unit price."""
    return F.col("item_quantity") * F.col("purchase_value")


def arrived_before(cutoff: datetime) -> Column:
    """Return whether a job starting at `cutoff` sees the row. Rows with a null arrival time are always visible."""
    return F.col(ARRIVAL_TIME).isNull() | (
        F.col(ARRIVAL_TIME) < timestamp_ntz_literal(cutoff)
    )


def arrival_columns(arrival_time: Column) -> dict[str, Column]:
    """Return the arrival time and arrival date expressions as a mapping for `withColumns`."""
    return {ARRIVAL_TIME: arrival_time, ARRIVAL_DATE: F.to_date(arrival_time)}
