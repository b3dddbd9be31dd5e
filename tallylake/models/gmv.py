"""Forecast GMV for future days, and nowcast it for recent days that still have late-arriving events.

Both models are fitted with medians for robustness, because campaigns, outages and release date changes
turn individual days into extreme outliers. Each median covers at most a few rows per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import PURCHASE, SUBSIDIARIES
from tallylake.functions import money
from tallylake.periods import Period
from tallylake.plans.gold import GOLD_KEY, counts_toward_gmv
from tallylake.plans.replay import compute_visibility_intervals, seen_on

_MIN_ARRIVAL_DATE = date(1900, 1, 1)


def forecast(
    gold: DataFrame,
    training_period: Period,
    days_ahead: int = 14,
    subsidiaries: Sequence[str] = SUBSIDIARIES,
    level_days: int = 28,
) -> DataFrame:
    """Return each subsidiary's `forecast_gmv` and `actual_gmv` for the days after `training_period`.

    The forecast is a linear trend times a weekday seasonality factor. The factor is the median ratio of
    a day to its centered 7-day moving average, pooled across subsidiaries. On the deseasonalized series,
    the slope is the median daily change between days `level_days` apart, and the level is the detrended
    median of the last `level_days` days. A day without GMV counts as 0.
    """
    days = Period(
        training_period.start, training_period.end + timedelta(days_ahead)
    ).calendar(gold.sparkSession)
    series = (
        days.withColumn("subsidiary", F.explode(F.lit(list(subsidiaries))))
        .join(gold, list(GOLD_KEY), "left")
        .withColumn("actual_gmv", F.coalesce("gmv", F.lit(0.0)))
        .withColumn(
            "known",
            F.when(
                training_period.holds("date"), money.finite_or_null(F.col("actual_gmv"))
            ),
        )
    )
    subsidiary_window = Window.partitionBy("subsidiary")
    date_window = subsidiary_window.orderBy("date")
    offset = F.datediff("date", F.lit(training_period.end))
    deseasonalized = F.try_divide("known", "factor")
    drift = F.col("slope") * offset
    predicted = F.greatest((F.col("level") + drift) * F.col("factor"), F.lit(0.0))
    return (
        series.withColumn(
            "ratio",
            F.try_divide("known", F.avg("known").over(date_window.rowsBetween(-3, 3))),
        )
        .withColumn(
            "factor", F.median("ratio").over(Window.partitionBy(F.weekday("date")))
        )
        .withColumn(
            "daily_change",
            (deseasonalized - F.lag(deseasonalized, level_days).over(date_window))
            / level_days,
        )
        .withColumn(
            "slope",
            F.coalesce(F.median("daily_change").over(subsidiary_window), F.lit(0.0)),
        )
        .withColumn(
            "level",
            F.median(F.when(offset > -level_days, deseasonalized - drift)).over(
                subsidiary_window
            ),
        )
        .where(offset > 0)
        .select(*GOLD_KEY, "actual_gmv", predicted.alias("forecast_gmv"))
        .orderBy(*GOLD_KEY)
    )


def nowcast(
    purchases: DataFrame, run_date: date, recent_days: int = 7, settling_days: int = 21
) -> DataFrame:
    """Estimate the final GMV of recent days from the data available as of `run_date`.

    Days at least `settling_days` old are treated as final. They provide the median factor by which a
    day's GMV changes after each age, like development factors for insurance claims. `predicted_gmv`
    is `provisional_gmv` times the factor for its age. `settled_gmv`, computed from all rows of the raw
    feed, is included for backtesting only and does not affect the prediction.
    """
    recent_period = Period(
        run_date - timedelta(recent_days), run_date - timedelta(days=1)
    )
    ages = range(1, recent_days + 1)
    development = (
        compute_visibility_intervals(
            purchases, PURCHASE, Period(_MIN_ARRIVAL_DATE, run_date)
        )
        .where(counts_toward_gmv() & (F.col("release_date") < run_date))
        .groupBy(F.col("release_date").alias("date"))
        .agg(
            F.array(
                *(_gmv_if(seen_on(F.date_add("release_date", age))) for age in ages)
            ).alias("by_age"),
            _gmv_if(seen_on(F.lit(run_date))).alias("provisional_gmv"),
            _gmv_if(F.col("seen_until").isNull()).alias("settled_gmv"),
        )
    )
    current_age = F.datediff(F.lit(run_date), "date")
    development_ratio = money.finite_or_null(
        F.try_divide("provisional_gmv", F.element_at("by_age", F.col("age")))
    )
    factor = F.median(F.when(current_age >= settling_days, development_ratio)).over(
        Window.partitionBy("age")
    )
    predicted = F.coalesce(
        money.finite_or_null(F.col("provisional_gmv")), F.lit(0.0)
    ) * F.coalesce(factor, F.lit(1.0))
    return (
        recent_period.calendar(purchases.sparkSession)
        .join(development, "date", "full")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0.0))
                for name in ("provisional_gmv", "settled_gmv")
            }
        )
        .withColumn("age", F.explode(F.lit(list(ages))))
        .withColumn("predicted_gmv", predicted)
        .where(F.col("age") == current_age)
        .select("date", "provisional_gmv", "settled_gmv", "predicted_gmv")
        .orderBy("date")
    )


def _gmv_if(condition: Column) -> Column:
    return money.total_or_zero(F.when(condition, F.col("purchase_total_value")))
