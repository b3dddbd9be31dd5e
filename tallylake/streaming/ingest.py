"""Streaming ingestion jobs that parse, validate or deduplicate events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.feeds import BRONZE_FEEDS, PURCHASE, STRING, Bronze, Feed, build_schema
from tallylake.quality.rules import event_rules, split_by_rules, union_with_destination
from tallylake.session import run_concurrently
from tallylake.sources.batches import BatchTable
from tallylake.sources.landing import (
    ORIGIN_SCHEMA,
    REJECT_SCHEMA,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from tallylake.streaming.job import Inbox, StreamJob, read_once


class BronzeStream(StreamJob):
    """Appends each line of a landed file exactly once to its feed's table or to the rejects table."""

    def updates(self, inbox: Inbox) -> DataFrame:
        return inbox.landed_files(self.spark)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = self._staged(parse_lines(batch_df))
        writes = [
            partial(self._table(feed).write, accepted_lines(lines, feed), batch_id)
            for feed in BRONZE_FEEDS
        ]
        run_concurrently(
            self.spark,
            [*writes, partial(self._rejects.write, rejected_lines(lines), batch_id)],
        )

    def read(self) -> Bronze:
        """Read the three bronze tables, including each row's `file_id` and `line_no`."""
        return Bronze.load(lambda feed: self._table(feed).read())

    def rejects(self) -> DataFrame:
        """Read the lines that failed to parse."""
        return self._rejects.read()

    def _table(self, feed: Feed) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/{feed.name}",
            StructType([*feed.schema, *ORIGIN_SCHEMA]),
        )

    @property
    def _rejects(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/rejects", REJECT_SCHEMA)


class QuarantineStream(StreamJob):
    """Appends each purchase event to `valid`, or to `quarantine` along with the rules it failed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.valid = BatchTable(spark, f"{folder}/valid", PURCHASE.schema)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            StructType([*PURCHASE.schema, *build_schema(failed_rules=STRING)]),
        )

    def updates(self, inbox: Inbox) -> DataFrame:
        return inbox.feed(self.spark, PURCHASE)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_rules(batch_df, event_rules())
        writes = [
            partial(self.valid.write, valid_df, batch_id),
            partial(self.quarantine.write, invalid_df, batch_id),
        ]
        with read_once(batch_df):
            run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return the union of both outputs, with each event's `failed_rules` and `destination`."""
        return union_with_destination(self.valid.read(), self.quarantine.read())


class DedupStream(StreamJob):
    """Deduplicates a feed, appending each distinct event once no matter how often or how late it is redelivered.

    Streaming `dropDuplicates` would shuffle all duplicates of an event to one task, whereas partial
    aggregation combines them before the shuffle. The state tracks the timestamps of the first and last
    micro-batches containing the event, and the event is new only while the two are equal.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = PURCHASE):
        super().__init__(spark, folder)
        self.feed = feed
        self._events = BatchTable(spark, f"{folder}/events", feed.schema)

    def updates(self, inbox: Inbox) -> DataFrame:
        return (
            inbox.feed(self.spark, self.feed)
            .withColumn("batch_clock", F.current_timestamp())
            .groupBy(*self.feed.columns)
            .agg((F.min("batch_clock") == F.max("batch_clock")).alias("is_new"))
            .where("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read all deduplicated events written so far."""
        return self._events.read()
