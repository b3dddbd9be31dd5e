"""Monitoring jobs, each implemented as a streaming aggregation with small per-key state."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import (
    ARRIVAL_TIME,
    BRONZE_FEEDS,
    EXTRA_INFO,
    LONG,
    TIMESTAMP_NTZ,
    PURCHASE,
    STARTED,
    STRING,
    build_schema,
)
from tallylake.functions.logic import all_not_null, any_row_matches
from tallylake.functions.purchases import has_status, is_decided
from tallylake.functions.time import hour_start, timestamp_ntz_literal
from tallylake.operators.joins import concat
from tallylake.session import run_concurrently
from tallylake.sources.keyed import KeyedTable
from tallylake.sources.snapshots import MonthlyTable, Snapshot, collect_storage_months
from tallylake.streaming.job import Inbox, StreamJob

_HOURLY_COUNT_SCHEMA = build_schema(
    feed=STRING, hour_start=TIMESTAMP_NTZ, row_count=LONG
)
_MATCH_SCHEMA = build_schema(
    purchase_id=LONG,
    purchase_partition=LONG,
    purchase_at=TIMESTAMP_NTZ,
    extra_info_at=TIMESTAMP_NTZ,
    match_state=STRING,
)
_OPEN_PURCHASE_SCHEMA = build_schema(
    purchase_id=LONG,
    purchase_partition=LONG,
    started_at=TIMESTAMP_NTZ,
    last_seen_at=TIMESTAMP_NTZ,
)
_COUNTS_TABLE = KeyedTable("counts", _HOURLY_COUNT_SCHEMA, ("feed", "hour_start"))
_MATCHES_TABLE = KeyedTable("matches", _MATCH_SCHEMA, PURCHASE.key, PURCHASE.partition)
_WAITING_TABLE = MonthlyTable("waiting", _OPEN_PURCHASE_SCHEMA)
_STALLED_TABLE = MonthlyTable("stalled", _OPEN_PURCHASE_SCHEMA, PURCHASE.partition)


class HourlyCountStream(StreamJob):
    """Counts rows per feed and arrival hour. Late rows count towards the hour of their arrival timestamp."""

    def updates(self, inbox: Inbox) -> DataFrame:
        events_df = inbox.feeds(self.spark, BRONZE_FEEDS).where(
            F.col(ARRIVAL_TIME).isNotNull()
        )
        return events_df.groupBy(
            "feed", hour_start(ARRIVAL_TIME).alias("hour_start")
        ).agg(F.count("*").alias("row_count"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(self.spark, self.folder)
        _COUNTS_TABLE.update(snapshot, batch.repartition(len(BRONZE_FEEDS), "feed"))
        snapshot.commit(batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current row count for each feed and hour that has data."""
        return _COUNTS_TABLE.read(Snapshot(self.spark, self.folder))


class ExtraInfoMatchStream(StreamJob):
    """Tracks whether each purchase's extra info arrived at most `max_delay` after the purchase.

    A stream-stream join would retain every row in state and pair all versions of a key. Only the first
    arrival on each side matters, so the two streams are unioned and aggregated instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.allowed = max_delay

    def updates(self, inbox: Inbox) -> DataFrame:
        feeds_by_column = {"purchase_at": PURCHASE, "extra_info_at": EXTRA_INFO}
        first_arrival_aggs = [
            F.min(F.when(F.col("feed") == feed.name, F.col(ARRIVAL_TIME))).alias(name)
            for name, feed in feeds_by_column.items()
        ]
        purchase_at, extra_info_at = map(F.col, feeds_by_column)
        match_state = (
            F.when(extra_info_at.isNull(), "purchase_only")
            .when(purchase_at.isNull(), "extra_info_only")
            .when(extra_info_at - purchase_at <= F.lit(self.allowed), "in_time")
            .otherwise("late")
        )
        events_df = inbox.feeds(self.spark, list(feeds_by_column.values())).where(
            all_not_null(*PURCHASE.key, ARRIVAL_TIME)
        )
        return (
            events_df.groupBy(*PURCHASE.key)
            .agg(*first_arrival_aggs)
            .withColumn("match_state", match_state)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(self.spark, self.folder)
        _MATCHES_TABLE.update(snapshot, batch)
        snapshot.commit(batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current match state for each key seen in either stream."""
        return _MATCHES_TABLE.read(Snapshot(self.spark, self.folder))


class StalledPurchaseStream(StreamJob):
    """Tracks purchases that started more than `stall_timeout` ago and still have no outcome.

    Age is measured against a high-water mark (the latest arrival time seen), so replaying old files
    gives the same result. A purchase can time out without receiving a new event, so open purchases
    still within the timeout are kept in a second table that every micro-batch rechecks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stall_timeout: timedelta = timedelta(days=5),
    ):
        super().__init__(spark, folder)
        self.patience = stall_timeout

    def updates(self, inbox: Inbox) -> DataFrame:
        events_df = inbox.feed(self.spark, PURCHASE).where(
            all_not_null(*PURCHASE.key, ARRIVAL_TIME)
        )
        return events_df.groupBy(*PURCHASE.key).agg(
            F.min(F.when(has_status(STARTED), F.col(ARRIVAL_TIME))).alias("started_at"),
            F.max(ARRIVAL_TIME).alias("last_seen_at"),
            any_row_matches(is_decided()).alias("decided"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(self.spark, self.folder)
        updates_df = self._staged(batch)
        high_water_mark = updates_df.agg(F.max("last_seen_at")).first()[0]
        if high_water_mark is None:
            return
        if "clock" in snapshot.last_run:
            high_water_mark = max(
                high_water_mark, datetime.fromisoformat(snapshot.last_run["clock"])
            )
        is_overdue = F.col("started_at") < timestamp_ntz_literal(
            high_water_mark - self.patience
        )

        def exclude_updated_keys(df: DataFrame) -> DataFrame:
            return df.join(updates_df, list(PURCHASE.key), "left_anti")

        open_df = concat(
            [
                exclude_updated_keys(snapshot.read(_WAITING_TABLE)),
                updates_df.where(~F.col("decided")),
            ]
        )
        affected_months = collect_storage_months(
            concat([updates_df, snapshot.read(_WAITING_TABLE).where(is_overdue)]),
            PURCHASE.partition,
        )
        stalled_df = concat(
            [
                exclude_updated_keys(snapshot.read(_STALLED_TABLE, affected_months)),
                open_df.where(is_overdue),
            ]
        )
        writes = [
            partial(snapshot.replace, _STALLED_TABLE, stalled_df, affected_months),
            partial(snapshot.replace, _WAITING_TABLE, open_df.where(~is_overdue)),
        ]
        run_concurrently(self.spark, writes)
        snapshot.commit(batch_id=batch_id, clock=high_water_mark)

    def read(self) -> DataFrame:
        """Return the stalled purchases as of the last committed batch."""
        return Snapshot(self.spark, self.folder).read(_STALLED_TABLE)
