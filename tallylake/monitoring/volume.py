"""Monitor row counts and join coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_DATE, BRONZE_FEEDS, PURCHASE, Bronze
from tallylake.functions.logic import holds
from tallylake.operators.joins import concat
from tallylake.periods import Period
from tallylake.plans.gold import GOLD_TABLE, gold_from_bronze
from tallylake.plans.silver import SILVER_TABLE
from tallylake.quality.checks import flag_purchase_matches


def count_rows_per_layer(bronze: Bronze, period: Period) -> DataFrame:
    """Count the rows in each bronze feed and in the derived silver and gold tables."""
    tables = [
        *((feed.name, "bronze", events) for feed, events in bronze.by_feed()),
        (SILVER_TABLE, "silver", bronze.purchases.select(*PURCHASE.key).distinct()),
        (GOLD_TABLE, "gold", gold_from_bronze(bronze, period)),
    ]
    return concat(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name, layer, df in tables
    )


def compare_volume_to_weekday_average(
    bronze: Bronze, period: Period, max_drop: float = 0.5
) -> DataFrame:
    """Compare each feed's daily row count in `period` to its historical average for the same weekday.

    Days with no rows are reported but excluded from the average, so an outage does not lower the
    baseline. `alert` is true when the count falls below the baseline by more than the fraction `max_drop`.
    """
    daily_counts = (
        bronze.stacked(ARRIVAL_DATE)
        .where(F.col(ARRIVAL_DATE) <= period.end)
        .groupBy("feed", F.col(ARRIVAL_DATE).alias("date"))
        .agg(F.count("*").alias("row_count"))
    )
    feeds = F.explode(F.lit([feed.name for feed in BRONZE_FEEDS]))
    date_spine = period.calendar(daily_counts.sparkSession).withColumn("feed", feeds)
    baseline_window = (
        Window.partitionBy("feed", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_counts.join(date_spine, ["feed", "date"], "full")
        .withColumn("baseline", F.avg("row_count").over(baseline_window))
        .where(period.holds("date"))
        .fillna({"row_count": 0})
        .withColumn(
            "alert", holds(F.col("row_count") < (1 - max_drop) * F.col("baseline"))
        )
    )


def join_coverage(bronze: Bronze, threshold_denominator: int = 10) -> DataFrame:
    """Count current purchases per order date, and those with no matching item or no matching extra info.

    `alert` is true when either unmatched rate exceeds 1 / `threshold_denominator`.
    """
    daily_counts = (
        flag_purchase_matches(bronze)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(~F.col("has_item")).alias("without_item"),
            F.count_if(~F.col("has_extra_info")).alias("without_extra_info"),
        )
    )
    return daily_counts.withColumn(
        "alert",
        F.greatest("without_item", "without_extra_info") * threshold_denominator
        > F.col("purchases"),
    )
