"""Monitor gold freshness, ingestion gaps and event arrival lag."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, PURCHASE, Bronze
from tallylake.functions.logic import all_not_null
from tallylake.functions.purchases import business_date
from tallylake.functions.time import interval_to_minutes, minutes_since_midnight
from tallylake.periods import Period, latest_due_date
from tallylake.plans.gold import counts_toward_gmv
from tallylake.plans.replay import compute_visibility_intervals, seen_on

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def freshness(purchases: DataFrame, period: Period) -> DataFrame:
    """Classify each date by whether sales were visible to the next morning's run, the last before the deadline.

    A date is `on_time` if any were visible, `late` if its sales only arrived afterwards, and otherwise `missing`.
    """
    run_period = Period(
        period.start + timedelta(days=1), period.end + timedelta(days=1)
    )
    counts = (
        compute_visibility_intervals(purchases, PURCHASE, run_period)
        .where(counts_toward_gmv(period))
        .groupBy(F.col("release_date").alias("date"))
        .agg(
            F.count_if(seen_on(F.date_add("release_date", 1))).alias(
                "purchases_at_deadline"
            ),
            F.count_if(F.col("seen_until").isNull()).alias("purchases_now"),
        )
    )
    status = F.when(F.col("purchases_at_deadline") > 0, "on_time").when(
        F.col("purchases_now") > 0, "late"
    )
    daily_counts = (
        period.calendar(purchases.sparkSession).join(counts, "date", "left").fillna(0)
    )
    return daily_counts.withColumn("freshness", status.otherwise("missing"))


def find_overdue_dates(
    gold: DataFrame, start: date, now: datetime | None = None
) -> DataFrame:
    """Return the dates from `start` onward that are past their deadline and have no rows in gold."""
    due_period = Period(start, latest_due_date(now))
    return due_period.calendar(gold.sparkSession).join(
        gold.select("date").distinct(), "date", "left_anti"
    )


def find_delivery_gaps(bronze: Bronze, cadence_minutes: int = 60) -> DataFrame:
    """Find gaps longer than `cadence_minutes` between consecutive arrivals in each feed.

    Arrivals are grouped into time buckets of `cadence_minutes`. No such gap fits inside a bucket, so only
    each bucket's first and last arrival matter, and the window runs over buckets instead of events.
    """
    time_bucket = F.floor(
        minutes_since_midnight(F.lit(date(1970, 1, 1)), ARRIVAL_TIME) / cadence_minutes
    )
    bucket_bounds = (
        bronze.stacked(ARRIVAL_TIME)
        .where(F.col(ARRIVAL_TIME).isNotNull())
        .groupBy("feed", time_bucket.alias("slot"))
        .agg(
            F.min(ARRIVAL_TIME).alias("gap_end"),
            F.max(ARRIVAL_TIME).alias("last_arrival"),
        )
    )
    gap_minutes = interval_to_minutes(F.col("gap_end") - F.col("gap_start"))
    return (
        bucket_bounds.withColumn(
            "gap_start",
            F.lag("last_arrival").over(Window.partitionBy("feed").orderBy("slot")),
        )
        .where(gap_minutes > cadence_minutes)
        .select(
            "feed", "gap_start", "gap_end", F.floor(gap_minutes).alias("gap_minutes")
        )
    )


def lag_histogram(purchases: DataFrame) -> DataFrame:
    """Count events by days from business date to arrival, with the cumulative share."""
    histogram = (
        purchases.select(
            F.datediff(F.to_date(ARRIVAL_TIME), business_date()).alias("lag_days")
        )
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count("*").alias("row_count"))
    )
    # An unpartitioned window is safe here: there is only one row per distinct lag in days.
    lag_window = Window.orderBy("lag_days")
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "cumulative_share",
        F.sum("row_count").over(lag_window) / F.sum("row_count").over(full_window),
    )


def lag_quantiles(purchases: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate arrival lag quantiles per producer, in minutes since the start of the order date.

    Each estimate is an observed lag, with a rank error of at most 1 / `accuracy` of the producer's row count.
    """
    lag = minutes_since_midnight("order_date", ARRIVAL_TIME)
    quantiles = F.percentile_approx(lag, list(_QUANTILES.values()), accuracy)
    return (
        purchases.where(all_not_null("order_date", ARRIVAL_TIME))
        .groupBy("producer_id")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
