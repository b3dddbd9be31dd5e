"""Persisted state of the two feeds used to compute GMV, for jobs that do not need silver.

The feeds share a key, so one row holds the latest version of each. A version is a struct whose fields
are ordered by sort priority, so `max` returns the latest version.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.feeds import ARRIVAL_TIME, EXTRA_INFO, LONG, PURCHASE, Feed, build_schema
from tallylake.functions.logic import all_not_null
from tallylake.jobs.state import (
    SALES_FEEDS,
    broadcast_if_small,
    filter_by_purchase_keys,
    get_state_table,
)
from tallylake.operators.joins import concat
from tallylake.sources.snapshots import AppendResult, MonthlyTable, Snapshot


def _build_version_schema(feed: Feed) -> StructType:
    return StructType(
        [
            feed.schema[ARRIVAL_TIME],
            *(
                field
                for field in feed.schema
                if field.name not in (*feed.key, ARRIVAL_TIME)
            ),
        ]
    )


_STATE_TABLE = MonthlyTable(
    "sales_state",
    build_schema(
        **dict.fromkeys(PURCHASE.key, LONG),
        **{feed.name: _build_version_schema(feed) for feed in SALES_FEEDS},
    ),
    PURCHASE.partition,
    get_state_table(PURCHASE).max_parts,
)


def upsert_sales(snapshot: Snapshot, events: DataFrame) -> AppendResult:
    """Upsert events from both feeds into the state in a single scan. The `feed` column identifies their source."""

    def build_version_struct(feed: Feed) -> Column:
        return F.when(
            F.col("feed") == feed.name, F.struct(*_build_version_schema(feed).names)
        ).alias(feed.name)

    # Extra info with a null in its join key cannot match any purchase.
    valid_events = events.where(
        (F.col("feed") == PURCHASE.name) | all_not_null(*EXTRA_INFO.key)
    )
    appended = snapshot.append(
        _STATE_TABLE,
        _newest(
            valid_events.select(*PURCHASE.key, *map(build_version_struct, SALES_FEEDS))
        ),
    )
    snapshot.compact(_STATE_TABLE, _newest)
    return appended


def get_sales_changes(snapshot: Snapshot, batch: AppendResult) -> DataFrame:
    """Return the affected purchases before (`sign` -1) and after (`sign` 1) an upsert.

    Unaffected stored rows are not shuffled.
    """
    stored_df = filter_by_purchase_keys(
        snapshot.read_committed(_STATE_TABLE, batch.months),
        broadcast_if_small(batch.rows, batch.count),
    )
    versions = concat(
        [stored_df.withColumn("stored", F.lit(True)), batch.rows]
    ).groupBy(*PURCHASE.key)

    def build_state_struct(sign: int, condition: Column) -> Column:
        latest_versions = (
            F.max(F.when(condition, F.col(feed.name))).alias(feed.name)
            for feed in SALES_FEEDS
        )
        return F.struct(F.lit(sign).alias("sign"), *latest_versions)

    states = versions.agg(
        F.array(
            build_state_struct(-1, F.col("stored")), build_state_struct(1, F.lit(True))
        ).alias("states")
    )
    return _flatten_state(states.select(*PURCHASE.key, F.inline("states")), "sign")


def get_purchases_released_on(snapshot: Snapshot, dates: Collection[date]) -> DataFrame:
    """Return the current row and subsidiary of each purchase with a stored version released on any of `dates`."""
    stored_df = snapshot.read(_STATE_TABLE)
    keys = stored_df.where(F.col(PURCHASE.name)["release_date"].isin(*dates))
    return _flatten_state(_newest(filter_by_purchase_keys(stored_df, keys)))


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PURCHASE.key).agg(
        *(F.max(feed.name).alias(feed.name) for feed in SALES_FEEDS)
    )


def _flatten_state(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    return rows.select(
        *PURCHASE.key,
        *passthrough_cols,
        f"{PURCHASE.name}.*",
        f"{EXTRA_INFO.name}.subsidiary",
    )
