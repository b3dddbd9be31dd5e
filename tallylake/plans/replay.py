"""Point-in-time replay of all daily gold runs in a single pass over the feeds.

Instead of deduplicating the feeds once per run, each version is assigned the interval of run days
on which it was current. The snapshot for any run is then a filter on those intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, EXTRA_INFO, PURCHASE, Bronze, Feed
from tallylake.functions import money
from tallylake.functions.time import add_minutes
from tallylake.operators.versions import latest_by_key
from tallylake.periods import GOLD_RUN_HOUR, Period
from tallylake.plans.gold import counts_toward_gmv, aggregate_sales
from tallylake.sources.scratch import materialize

_SUBSIDIARY_SPAN = "struct<from_day date, to_day date, subsidiary string>"


def compute_visibility_intervals(
    events: DataFrame, feed: Feed, run_period: Period, hour: int = GOLD_RUN_HOUR
) -> DataFrame:
    """Return the versions visible to daily runs at `hour`, with their `seen_from` and `seen_until` dates.

    `seen_until` is exclusive, and null for the current version. Versions that arrived after the last
    run are visible from the day after it. Versions are first deduplicated per key and run day, so the
    size of each window partition is bounded by the number of runs, however often a key was resent.
    """
    first_run_day = F.date_add(
        F.to_date(add_minutes(F.col(ARRIVAL_TIME), -hour * 60)), 1
    )
    seen_from = F.least(
        F.greatest(first_run_day, F.lit(run_period.start)),
        F.lit(run_period.end + timedelta(days=1)),
    )
    dated_events = events.select(*feed.columns, seen_from.alias("seen_from"))
    daily_versions = latest_by_key(
        dated_events, [*feed.key, "seen_from"], [ARRIVAL_TIME]
    )
    return daily_versions.withColumn(
        "seen_until",
        F.lead("seen_from").over(Window.partitionBy(*feed.key).orderBy("seen_from")),
    )


def seen_on(run_day: Column) -> Column:
    """Return whether a row from `compute_visibility_intervals` was the current version on `run_day`."""
    return (F.col("seen_from") <= run_day) & (
        F.col("seen_until").isNull() | (run_day < F.col("seen_until"))
    )


def replay_first_publications(
    bronze: Bronze, release_period: Period, run_period: Period
) -> DataFrame:
    """Rebuild gold as the daily runs would publish it, with each date's run day in `published_on`.

    Each run covers the dates in `release_period` before its run day, and publishes those that have
    sales and are not yet published.
    """
    earliest_run_day = F.greatest("seen_from", F.date_add("release_date", 1))
    eligible_versions = materialize(
        compute_visibility_intervals(bronze.purchases, PURCHASE, run_period)
        .where(
            counts_toward_gmv(release_period)
            & seen_on(earliest_run_day)
            & (earliest_run_day <= run_period.end)
        )
        .select(
            *PURCHASE.key,
            "release_date",
            "purchase_total_value",
            "seen_from",
            "seen_until",
        )
    )
    # Small enough to broadcast: at most one row per day in `release_period`.
    run_days = F.broadcast(
        eligible_versions.groupBy("release_date").agg(
            F.min(earliest_run_day).alias("run_day")
        )
    )
    published = _purchases_as_of_run(
        eligible_versions.join(run_days, "release_date"), bronze.extra_info, run_period
    )
    return aggregate_sales(
        published, "subsidiary", F.col("run_day").alias("published_on")
    ).select("date", "subsidiary", "gmv", "published_on")


def sales_by_age(
    bronze: Bronze, release_period: Period, ages: Sequence[int]
) -> DataFrame:
    """Compute `purchases` and `gmv` per release date and subsidiary as of the run `age_days` later."""
    run_period = Period(
        release_period.start + timedelta(min(ages)),
        release_period.end + timedelta(max(ages)),
    )
    versions_by_age = (
        compute_visibility_intervals(bronze.purchases, PURCHASE, run_period)
        .where(counts_toward_gmv(release_period))
        .withColumn("age_days", F.explode(F.lit(sorted(set(ages)))))
        .withColumn("run_day", F.date_add("release_date", "age_days"))
    )
    return aggregate_sales(
        _purchases_as_of_run(versions_by_age, bronze.extra_info, run_period),
        "age_days",
        "subsidiary",
    )


def daily_adjustments(
    bronze: Bronze, booking_period: Period, release_start: date
) -> DataFrame:
    """Compute purchase count and GMV deltas per `booked_on` day for release dates from `release_start` onward.

    Each day uses the data received by end of day and covers release dates up to and including that day. Each interval
    in which a purchase is eligible and unchanged is booked on its first day and reversed the day after its last.
    """
    run_period = Period(booking_period.start - timedelta(days=1), booking_period.end)
    day_after_period = F.lit(booking_period.end + timedelta(days=1))
    visible_until = F.coalesce("seen_until", day_after_period)
    eligible_versions = compute_visibility_intervals(
        bronze.purchases, PURCHASE, run_period, hour=24
    ).where(counts_toward_gmv(Period(release_start, booking_period.end)))
    eligible_versions = eligible_versions.withColumns(
        {"first": F.greatest("seen_from", "release_date"), "end": visible_until}
    )

    # A purchase's subsidiary is null until its first extra info arrives. Each key has at most one interval per day.
    interval = F.struct(
        F.col("seen_from").alias("from_day"),
        visible_until.alias("to_day"),
        "subsidiary",
    )
    initial_interval = F.struct(
        F.lit(run_period.start), F.min("seen_from"), F.lit(None)
    ).cast(_SUBSIDIARY_SPAN)
    default_interval = F.struct(
        F.lit(run_period.start), day_after_period, F.lit(None)
    ).cast(_SUBSIDIARY_SPAN)
    subsidiaries = compute_visibility_intervals(
        bronze.extra_info, EXTRA_INFO, run_period, hour=24
    ).groupBy(*EXTRA_INFO.key)
    subsidiaries = subsidiaries.agg(
        F.array_append(F.collect_list(interval), initial_interval).alias("spans")
    )

    overlap_start = F.greatest("first", "from_day")
    overlap_end = F.least("end", "to_day")
    signed_amount = F.col("sign") * F.col("purchase_total_value")
    return (
        eligible_versions.join(subsidiaries, list(PURCHASE.key), "left")
        .select("*", F.inline(F.coalesce("spans", F.array(default_interval))))
        .where(overlap_start < overlap_end)
        .select(
            "*",
            F.stack(F.lit(2), overlap_start, F.lit(1), overlap_end, F.lit(-1)).alias(
                "booked_on", "sign"
            ),
        )
        .where(booking_period.holds("booked_on"))
        .groupBy("booked_on", F.col("release_date").alias("date"), "subsidiary")
        .agg(
            F.sum("sign").alias("purchases_change"),
            F.round(money.total_or_zero(signed_amount), 2).alias("gmv_change"),
        )
        .where("purchases_change != 0 OR gmv_change != 0")
    )


def _purchases_as_of_run(
    purchase_intervals: DataFrame, extra_info: DataFrame, run_period: Period
) -> DataFrame:
    """Return the purchase versions that were current on their `run_day`, with the subsidiary as of that day."""
    is_visible = seen_on(F.col("run_day"))
    purchases = (
        purchase_intervals.where(is_visible)
        .drop("seen_from", "seen_until")
        .alias("purchase")
    )
    subsidiaries = compute_visibility_intervals(
        extra_info, EXTRA_INFO, run_period
    ).alias("extra")
    key_conditions = [
        F.col(f"purchase.{name}") == F.col(f"extra.{name}") for name in PURCHASE.key
    ]
    return purchases.join(subsidiaries, [*key_conditions, is_visible], "left").select(
        "purchase.*", "subsidiary"
    )
