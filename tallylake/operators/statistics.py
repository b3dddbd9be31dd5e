"""Exact statistics for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe, lookup
from tallylake.operators.sequences import order_within_keys, running_sum
from tallylake.sources.scratch import materialize


def order_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's non-null `count`, maximum (`highest`) and two middle values.

    `lower_middle` and `upper_middle` are equal for an odd count; their mean is the median. Unlike
    Spark's `median`, this does not hold all distinct values of a group in one task's memory.
    """
    histogram = materialize(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_rows").alias("count"))
    cumulative = (
        order_within_keys(histogram, keys, [value_col])
        .with_columns(_through=running_sum(F.col("_rows")))
        .rows()
    )
    midpoint_offset = 2 * F.col("_through") - F.col("count")
    return (
        join_null_safe(cumulative, totals, keys, "inner")
        .groupBy(*keys, "count")
        .agg(
            F.min(F.when(midpoint_offset >= 0, F.col(value_col))).alias("lower_middle"),
            F.min(F.when(midpoint_offset > 0, F.col(value_col))).alias("upper_middle"),
            F.max(value_col).alias("highest"),
        )
    )


def sigma_clipped_stats(
    df: DataFrame,
    key: str,
    value_col: str,
    *,
    deviations: float,
    slack: float,
    max_passes: int,
) -> DataFrame:
    """Summarise each group after iteratively removing outliers (sigma clipping).

    Each pass permanently drops values more than `deviations` sample standard deviations plus `slack`
    from the mean of the retained values. Returns each group's total `count`, the number retained
    (`kept`), and their `lowest`, `highest` and `mean`. Null keys and values are ignored.

    The retained values always form an interval, so each pass materializes one row per group and the
    values themselves are written only once. Iteration stops early when a pass drops nothing.
    """
    values = materialize(
        df.select(key, value_col).where(
            F.col(key).isNotNull() & F.col(value_col).isNotNull()
        )
    )
    is_outlier = (
        F.abs(F.col(value_col) - F.col("mean")) > deviations * F.col("spread") + slack
    )
    is_retained = F.col(value_col).between(F.col("lowest"), F.col("highest")) & (
        F.col("spread").isNull() | ~is_outlier
    )

    summary = _summarize(values.withColumn("_kept", F.col(value_col)), key)
    retained_count = None
    for _ in range(max_passes):
        summary = materialize(summary)
        retained_count, previous_count = (
            summary.agg(F.sum("kept")).first()[0],
            retained_count,
        )
        if retained_count == previous_count:
            break
        values_with_stats = lookup(values, summary, [key])
        summary = _summarize(
            values_with_stats.withColumn(
                "_kept", F.when(is_retained, F.col(value_col))
            ),
            key,
        )
    return summary.drop("spread")


def _summarize(values: DataFrame, key: str) -> DataFrame:
    return values.groupBy(key).agg(
        F.count("*").alias("count"),
        F.count("_kept").alias("kept"),
        F.min("_kept").alias("lowest"),
        F.max("_kept").alias("highest"),
        F.avg("_kept").alias("mean"),
        F.stddev_samp("_kept").alias("spread"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    All columns are profiled in a single scan. An empty table still yields one row of zeros per column.
    """
    columns = df.columns
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    is_non_null = F.coalesce(
        *(F.when(F.col(name).isNotNull(), True) for name in columns), F.lit(False)
    )
    value_counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(grouping_column.alias("_column"), F.count("*").alias("_rows"))
        .select("_column", "_rows", is_non_null.alias("_is_value"))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(0), F.lit(False)
    )
    non_null_count = F.when(F.col("_is_value"), F.col("_rows")).otherwise(0)
    return (
        value_counts.union(zero_counts)
        .groupBy(F.col("_column").alias("column_name"))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(F.col("_rows") - non_null_count).alias("null_rows"),
            F.count_if("_is_value").alias("distinct_values"),
            F.max(non_null_count).alias("top_value_rows"),
        )
    )
