"""Detect daily GMV anomalies and identify the producers driving GMV changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions import money
from tallylake.functions.logic import holds
from tallylake.periods import Period
from tallylake.plans.gold import counts_toward_gmv, aggregate_sales

# Prevents floating-point error from triggering an alert when GMV is exactly at the threshold.
_EPSILON = 0.001
_DAYS_PER_WEEK = 7


def compare_gmv_to_moving_averages(
    gold: DataFrame, window_days: Sequence[int] = (7, 30), tolerance: float = 0.5
) -> DataFrame:
    """Add each subsidiary's moving averages over the preceding days (`mean_<days>`) and an `alert` flag to gold.

    The windows use range frames because dates may be missing; missing dates are skipped, not treated as zero.
    `alert` is true when GMV deviates from any of the averages by more than `tolerance` times that average.
    """
    window = Window.partitionBy("subsidiary").orderBy(F.unix_date("date"))
    means = {
        f"mean_{days}": F.avg("gmv").over(window.rangeBetween(-days, -1))
        for days in window_days
    }
    outlier_flags = [
        holds(F.abs(F.col("gmv") - F.col(mean)) > tolerance * F.abs(mean) + _EPSILON)
        for mean in means
    ]
    return gold.withColumns(means).withColumn(
        "alert", F.array_max(F.array(*outlier_flags))
    )


def biggest_movers(purchases: DataFrame, period: Period, top: int = 5) -> DataFrame:
    """Return the producers with the largest absolute week-over-week GMV change for each day.

    Expects the current version of each purchase. A producer's GMV counts as 0 on a day with no sales.
    """
    daily_sales = aggregate_sales(
        purchases.where(counts_toward_gmv(period)), "producer_id"
    )
    # Emit each row twice: once for its own date and once as the baseline for a week later.
    exploded = daily_sales.withColumn("shift", F.explode(F.lit([0, _DAYS_PER_WEEK])))
    week_over_week = exploded.groupBy(
        F.date_add("date", "shift").alias("date"), "producer_id"
    ).agg(
        *(
            F.round(
                money.total_or_zero(F.when(F.col("shift") == shift, F.col("gmv"))), 2
            ).alias(name)
            for name, shift in {"gmv": 0, "previous_gmv": _DAYS_PER_WEEK}.items()
        )
    )
    change_cents = F.rint(F.abs(F.col("gmv") - F.col("previous_gmv")) * 100)
    rank_window = Window.partitionBy("date").orderBy(
        change_cents.desc(), F.asc_nulls_last("producer_id")
    )
    return (
        week_over_week.where(
            Period(period.start + timedelta(_DAYS_PER_WEEK), period.end).holds("date")
            & (change_cents > 0)
        )
        .select(
            "date",
            F.row_number().over(rank_window).alias("driver_rank"),
            "producer_id",
            "gmv",
            "previous_gmv",
        )
        .where(F.col("driver_rank") <= top)
    )
