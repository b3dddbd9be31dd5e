"""Boolean helpers for nullable columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def any_true(flag_columns: Iterable[str]) -> Column:
    """Return whether any of the boolean columns is true."""
    return reduce(or_, map(F.col, flag_columns))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_row_matches(condition: Column) -> Column:
    """Return whether any row in a group meets the condition. The aggregate is never null for a group."""
    return F.bool_or(holds(condition))
