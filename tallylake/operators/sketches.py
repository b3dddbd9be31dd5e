"""Aggregations based on fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Return `row_count` and approximate rolling distinct counts for each date that has rows.

    `window_days` maps each output column to a trailing window length that includes the current date.
    The input is scanned once to build a HyperLogLog sketch per day, and only those sketches are merged.
    """
    daily_sketches = df.groupBy(date_col).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_col, _HLL_PRECISION).alias("sketch"),
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(name)
        for name, days in window_days.items()
    ]
    return (
        exploded.groupBy(F.date_add(date_col, "age").alias(date_col))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("row_count"))).alias("row_count"),
            *estimates,
        )
        .where(F.col("row_count").isNotNull())
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null values that occur in at least `min_share` of the rows. `columns` must share one type.

    Returns `column_name`, `value` and `row_count`. The first scan finds candidates with Spark's
    frequent-items sketch, which has no false negatives, and the second counts only those. Neither
    shuffles the full set of distinct values. The sketch keeps at most 2 / `min_share` candidates
    per column, which bounds the size of the broadcast and the window.
    """
    candidates = (
        df.freqItems(list(columns), support=min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "values")
        .select(
            "column_name",
            F.explode("values").alias("value"),
            F.lit(True).alias("nominated"),
        )
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("nominated"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / total_rows)
        .where(F.col("value").isNotNull() & (F.col("share") >= min_share))
        .drop("share")
    )
