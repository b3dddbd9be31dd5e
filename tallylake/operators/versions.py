"""Deduplication, ranking, history and as-of joins for versioned records.

Ties in the caller's sort order are broken by the remaining columns, so all results are
deterministic regardless of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.logic import all_not_null
from tallylake.operators.joins import concat, join_null_safe
from tallylake.operators.sequences import (
    lead,
    order_within_keys,
    last_non_null,
    length,
    row_number,
    lag,
)


def total_order_columns(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return `order_by` followed by the other non-key columns, in schema order, as tiebreakers."""
    return [
        *order_by,
        *(name for name in events.columns if name not in (*keys, *order_by)),
    ]


def latest_first_order(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Return `total_order_columns` descending with nulls last, the exact reverse of Spark's default sort.

    Spark cannot sort maps, so columns that contain one are compared as strings.
    """
    string_casts = {
        name: F.col(name).cast("string")
        for name, dtype in events.dtypes
        if "map<" in dtype
    }
    return [
        F.desc_nulls_last(string_casts.get(name, name))
        for name in total_order_columns(events, keys, order_by)
    ]


def latest_by_key(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row. Null is treated as a regular key value.

    Spark plans this as a group limit before the shuffle, so each task emits at most one row per
    key regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(
        *latest_first_order(events, keys, order_by)
    )
    return (
        events.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def rank_versions(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `version_rank` and `version_count` per key. Rank 1 is the row that `latest_by_key` keeps."""
    versions = order_within_keys(
        events, keys, latest_first_order(events, keys, order_by)
    )
    return versions.with_columns(
        version_rank=row_number(), version_count=length()
    ).rows()


def build_version_history(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history per key, with `version_no`, `valid_from` and `valid_to`.

    Rows with a null timestamp are ignored, timestamp ties keep the row that sorts last, and consecutive
    identical states are merged into one interval. The current state has a null `valid_to`.
    """
    columns = [name for name in events.columns if name != time_col]
    state = F.struct(*(name for name in columns if name not in keys))
    event_time = F.col(time_col)
    return (
        order_within_keys(
            events.where(event_time.isNotNull()),
            keys,
            total_order_columns(events, keys, [time_col]),
        )
        .with_columns(_next_time=lead(event_time))
        .where(~event_time.eqNullSafe(F.col("_next_time")))
        .with_columns(_last_state=lag(state))
        .where(~state.eqNullSafe(F.col("_last_state")))
        .with_columns(version_no=row_number(), valid_to=lead(event_time))
        .rows()
        .select(*columns, "version_no", event_time.alias("valid_from"), "valid_to")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event's timestamp.

    Null keys and timestamps never match. Both inputs are unioned into one timeline per key and the
    version is forward-filled, so the work is linear even if a key has many rows on both sides.
    `keys_like` replaces `events` for hot key detection when `events` is expensive to compute.
    """
    payload_columns = [
        name for name in versions.columns if name not in (*keys, time_col)
    ]
    valid_versions = versions.where(all_not_null(*keys, time_col)).select(
        *keys, time_col, F.struct(*payload_columns).alias("_version")
    )
    timeline = order_within_keys(
        concat([events, valid_versions]),
        keys,
        [time_col, F.asc_nulls_last("_version")],
        keys_like=None if keys_like is None else concat([keys_like, valid_versions]),
    )
    matched = timeline.with_columns(_match=last_non_null(F.col("_version"))).rows()
    return matched.where(F.col("_version").isNull()).select(*events.columns, "_match.*")


def find_version_conflicts(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Find the key and timestamp combinations that have more than one distinct row.

    `distinct_versions` counts those rows, and `is_newest` flags conflicts that no later version resolves.
    """
    conflicts = (
        events.distinct()
        .groupBy(*keys, time_col)
        .agg(F.count("*").alias("distinct_versions"))
        .where(F.col("distinct_versions") > 1)
    )
    latest_timestamps = (
        events.groupBy(*keys)
        .agg(F.max(time_col).alias(time_col))
        .withColumn("is_newest", F.lit(True))
    )
    return join_null_safe(
        conflicts, latest_timestamps, [*keys, time_col], "left"
    ).fillna({"is_newest": False})
