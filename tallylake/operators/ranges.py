"""Match integers to inclusive ranges using an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_GRID_LEVEL = 4


def range_join(
    points: DataFrame, point_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Inner join on `start_col <= point_col <= end_col`. Ranges may overlap and have any width.

    Avoids a nested loop join by using a hierarchical grid index with cell widths of 1, 16, 256 and so on.
    Each range is exploded into the cells it overlaps at the finest level where it spans at most 16 cells,
    and each point is joined only to its own cell at each level.
    """
    levels = F.lit(list(range(0, 64, _BITS_PER_GRID_LEVEL)))
    level = F.col("_grid")
    eligible_levels = F.filter(
        levels,
        lambda x: F.try_subtract(_cell(end_col, x), _cell(start_col, x))
        < 2**_BITS_PER_GRID_LEVEL,
    )
    indexed_ranges = (
        ranges.where(F.col(start_col) <= F.col(end_col))
        .withColumn("_grid", F.array_min(eligible_levels))
        .withColumn(
            "_cell",
            F.explode(F.sequence(_cell(start_col, level), _cell(end_col, level))),
        )
    )
    return (
        points.withColumn("_grid", F.explode(levels))
        .withColumn("_cell", _cell(point_col, level))
        .join(indexed_ranges, ["_grid", "_cell"])
        .where(F.col(point_col).between(F.col(start_col), F.col(end_col)))
        .drop("_grid", "_cell")
    )


def _cell(value_col: str, level: Column) -> Column:
    """Return the index of the cell containing the value, in the grid with cell width 2**`level`."""
    return F.call_function("shiftright", F.col(value_col).cast("long"), level)
