"""Skew-tolerant window functions over the ordered rows of each key.

A standard window sends all rows of a key to one task, so it is used directly only for non-hot keys.
Hot-key rows are range-partitioned, sorted and split into slices. One window runs within each slice, and
a second, small window over one summary row per slice adds the contribution of the other slices. Both
paths give the same result, so the sampling used to detect hot keys affects only performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.sources.scratch import materialize

HOT_KEY_SETTING = "spark.tallylake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Caps the broadcast size. A key outside the top 100,000 accounts for at most about 0.001% of the rows
# and uses the standard window.
_MAX_HOT_KEYS = 100_000
_MAX_ROWS_PER_TASK = 5_000_000

_HOT = "_hot_key"
_SLICE = "_slice"
_PLACE = "_place"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedWindowFunction(NamedTuple):
    """A window function and the expressions that merge its per-slice partial results."""

    within: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Number the rows within each key, starting at 1."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        F.count("*"),
        _sum_preceding_slices,
        _add,
    )


def length() -> SlicedWindowFunction:
    """Count the rows for each key."""
    return SlicedWindowFunction(
        lambda window: F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        F.count("*"),
        lambda count, slices: F.sum(count).over(slices.rowsBetween(*_UNBOUNDED_FRAME))
        - count,
        _add,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row. `value` must not be null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        F.sum(value),
        _sum_preceding_slices,
        _add,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lag(value).over(window),
        F.max_by(value, _PLACE),
        lambda last, slices: F.lag(last).over(slices),
        F.coalesce,
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        F.min_by(value, _PLACE),
        lambda first, slices: F.lead(first).over(slices),
        F.coalesce,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))),
        lambda last, slices: F.last(last, ignorenulls=True).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        F.coalesce,
    )


def _sum_preceding_slices(subtotal: Column, slices: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(subtotal).over(slices.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


class _HotKeys(NamedTuple):
    """Hot keys with their numeric IDs, plus the task count and slice size for their rows.

    The task count is based on row count. Adaptive query execution would size partitions by compressed
    bytes and put millions of near-identical rows in one task.
    """

    numbers: DataFrame
    tasks: int
    slice_rows: int


@dataclass(frozen=True)
class HotKeySlices:
    """Hot-key rows, each tagged with its sort position and slice ID."""

    rows: DataFrame
    tasks: int

    def with_columns(
        self, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> HotKeySlices:
        """Add one column per window function, materializing first so that both passes read identical rows."""
        materialized = materialize(self.rows)
        within_slice = Window.partitionBy(_HOT, _SLICE).orderBy(_PLACE)
        across_slices = Window.partitionBy(_HOT).orderBy(_SLICE)
        summaries = [
            func.slice_summary.alias(name) for name, func in window_funcs.items()
        ]
        carryover = F.struct(
            *(
                func.from_other_slices(F.col(name), across_slices).alias(name)
                for name, func in window_funcs.items()
            )
        )
        per_slice = (
            materialized.groupBy(_HOT, _SLICE)
            .agg(*summaries)
            .select(_HOT, _SLICE, carryover.alias("_carried"))
        )
        result = (
            materialized.repartition(self.tasks, _HOT, _SLICE)
            .withColumns(
                {name: func.within(within_slice) for name, func in window_funcs.items()}
            )
            .join(per_slice, [_HOT, _SLICE])
            .withColumns(
                {
                    name: func.combine(F.col(name), F.col("_carried")[name])
                    for name, func in window_funcs.items()
                }
            )
        )
        return HotKeySlices(result.drop("_carried"), self.tasks)


@dataclass(frozen=True)
class KeyedSequences:
    """Rows ordered within each key. Chained operations share one shuffle and one sort for non-hot keys."""

    window: WindowSpec
    ordinary: DataFrame
    hot: HotKeySlices | None = None

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> KeyedSequences:
        """Add one column per window function."""
        ordinary = self.ordinary.withColumns(
            {name: func.within(self.window) for name, func in window_funcs.items()}
        )
        return KeyedSequences(
            self.window, ordinary, self.hot and self.hot.with_columns(window_funcs)
        )

    def where(self, condition: Column) -> KeyedSequences:
        """Filter by `condition`; subsequent window functions see only the matching rows."""
        hot = self.hot and HotKeySlices(self.hot.rows.where(condition), self.hot.tasks)
        return KeyedSequences(self.window, self.ordinary.where(condition), hot)

    def rows(self) -> DataFrame:
        """Return all rows with their added columns, in no particular order."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.rows.drop(_HOT, _SLICE, _PLACE))


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keys_like: DataFrame | None = None,
) -> KeyedSequences:
    """Partition `df` by `keys` and order by `order_by`, treating null as a regular key value.

    Eagerly runs a small job on just the key columns to detect hot keys. If `df` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as `keys_like`.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys = _find_hot_keys(df if keys_like is None else keys_like, keys)
    if hot_keys is None:
        return KeyedSequences(window, df)
    if keys_like is not None:
        df = materialize(df)
    tagged = join_null_safe(df, F.broadcast(hot_keys.numbers), keys, "left")
    # Use the input partition ID as a tiebreaker so that even identical rows spread across range partitions.
    sliced = (
        tagged.where(F.col(_HOT).isNotNull())
        .withColumn(_PLACE, F.spark_partition_id())
        .repartitionByRange(hot_keys.tasks, _HOT, *order_by, _PLACE)
        .sortWithinPartitions(_HOT, *order_by)
        .withColumn(_PLACE, F.monotonically_increasing_id())
        .withColumn(_SLICE, F.expr(f"{_PLACE} div {hot_keys.slice_rows}"))
    )
    return KeyedSequences(
        window,
        tagged.where(F.col(_HOT).isNull()).drop(_HOT),
        HotKeySlices(sliced, hot_keys.tasks),
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> _HotKeys | None:
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / fraction).alias("_rows"))
        .where(F.col("_rows") >= threshold)
        .orderBy(F.desc("_rows"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    row_counts = top_keys["_rows"].to_pylist()
    if not row_counts:
        return None
    keys_with_ids = top_keys.select(list(keys)).append_column(
        _HOT, pa.array(range(len(row_counts)))
    )
    return _HotKeys(
        spark.createDataFrame(keys_with_ids, df.select(*keys).schema.add(_HOT, "long")),
        tasks=max(
            spark.sparkContext.defaultParallelism, sum(row_counts) // _MAX_ROWS_PER_TASK
        ),
        # The square root keeps both the slice size and the number of slices per key small.
        slice_rows=max(threshold, math.isqrt(row_counts[0])),
    )
