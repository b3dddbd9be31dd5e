"""Streaming jobs that incrementally update the silver and gold layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import BRONZE_FEEDS, Bronze
from tallylake.jobs.incremental import SilverStore
from tallylake.jobs.live_sales import adjust_sales, read_sales
from tallylake.jobs.sales_state import get_sales_changes, upsert_sales
from tallylake.jobs.state import SALES_FEEDS
from tallylake.periods import Period
from tallylake.sources.batches import BatchTable
from tallylake.sources.landing import (
    REJECT_SCHEMA,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from tallylake.sources.snapshots import Snapshot
from tallylake.sources.tables import LANDED_FILE_SCHEMA
from tallylake.streaming.job import Inbox, StreamJob, read_once, rows_of


class SilverStream(StreamJob):
    """Merges each micro-batch of the three bronze feeds into a silver store."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        track_changes: bool = False,
        by_lifecycle: bool = False,
    ):
        super().__init__(spark, folder)
        self.silver = SilverStore(spark, folder, track_changes, by_lifecycle)

    def updates(self, inbox: Inbox) -> DataFrame:
        return inbox.feeds(self.spark, BRONZE_FEEDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self._is_committed(batch_id):
            with read_once(batch):
                self.silver.merge(
                    Bronze.load(partial(rows_of, batch)), batch_id=batch_id
                )

    def read(self) -> DataFrame:
        """Return the silver table as of the last committed batch."""
        return self.silver.read()


class GoldStream(StreamJob):
    """Maintains live daily sales aggregates, with retractions for corrected, cancelled or moved purchases.

    Each micro-batch applies the delta between its purchases' previous and current contributions.
    Aggregates and state are committed atomically, so a replay cannot double-count.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period | None = None):
        super().__init__(spark, folder)
        self.period = period

    def updates(self, inbox: Inbox) -> DataFrame:
        return inbox.feeds(self.spark, SALES_FEEDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_committed(batch_id):
            return
        snapshot = Snapshot(self.spark, self.folder)
        adjust_sales(
            snapshot,
            get_sales_changes(snapshot, upsert_sales(snapshot, batch)),
            self.period,
        )
        snapshot.commit(batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return `purchases` and `gmv` per date and subsidiary, as of the last committed batch."""
        return read_sales(Snapshot(self.spark, self.folder)).drop("units")


class LandingStream(StreamJob):
    """Ingests landed CSV files into a silver store and live daily sales, updating both atomically.

    Malformed lines are written to `rejects`, and files with no valid lines to `unusable`.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period | None = None):
        super().__init__(spark, folder)
        self.silver = SilverStore(spark, folder)
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)
        self.unusable = BatchTable(spark, f"{folder}/unusable", LANDED_FILE_SCHEMA)
        self._merge = partial(
            self.silver.merge, follow=partial(adjust_sales, period=period)
        )

    def start_from(self, bronze: Bronze) -> None:
        """Bootstrap the tables from bronze data that predates the first landed file."""
        self._merge(bronze)

    def updates(self, inbox: Inbox) -> DataFrame:
        return inbox.landed_files(self.spark)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_committed(batch_id):
            return
        with read_once(batch):
            lines_df = self._staged(parse_lines(batch))
            usable_file_ids_df = (
                lines_df.where(F.col("reason").isNull()).select("file_id").distinct()
            )
            self.unusable.write(
                batch.join(usable_file_ids_df, "file_id", "left_anti"), batch_id
            )
        self.rejects.write(rejected_lines(lines_df), batch_id)
        self._merge(Bronze.load(partial(accepted_lines, lines_df)), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return `purchases`, `gmv` and `units` per date and subsidiary, as of the last committed batch."""
        return read_sales(Snapshot(self.spark, self.folder))
