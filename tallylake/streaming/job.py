"""Shared streaming infrastructure: file sources and the base class for checkpointed jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallylake.feeds import Feed
from tallylake.operators.joins import concat, lookup
from tallylake.session import cached
from tallylake.sources.landing import (
    accepted_lines,
    as_landed_files,
    file_id,
    parse_lines,
    rejected_lines,
)
from tallylake.sources.snapshots import Snapshot
from tallylake.sources.tables import LANDED_FILE_SCHEMA, materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# State is never evicted, so store it on disk instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory of `parquet` or `csv` files, with one subdirectory per feed."""

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def feed(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream one feed's events. CSV columns are mapped by each file's header; malformed CSVs never fail the query."""
        path = f"{self.folder}/{feed.name}"
        if self.file_format == "csv":
            lines_df = _parse_feed_lines(
                self._reader(spark)
                .format("binaryFile")
                .schema(_BINARY_FILE_SCHEMA)
                .load(path),
                feed,
            )
            return accepted_lines(lines_df, feed).select(*feed.columns)
        return self._reader(spark).schema(feed.schema).parquet(path)

    def set_aside(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return the CSV lines that `Inbox.feed` rejects, with the source file's `path` and the rejection reason."""
        files_df = spark.read.load(
            f"{self.folder}/{feed.name}", "binaryFile", recursiveFileLookup=True
        )
        paths_df = files_df.select(file_id().alias("file_id"), "path")
        return lookup(
            rejected_lines(_parse_feed_lines(files_df, feed)), paths_df, ["file_id"]
        )

    def feeds(self, spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
        """Union several feeds so they share one checkpoint. The `feed` column identifies each row's source."""
        return concat(
            self.feed(spark, feed).withColumn("feed", F.lit(feed.name))
            for feed in feeds
        )

    def landed_files(self, spark: SparkSession) -> DataFrame:
        """Stream one row per landed file, from either raw CSV files or Parquet rows under `landed_file`."""
        if self.file_format == "csv":
            reader = (
                self._reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
            )
            return as_landed_files(
                reader.option("pathGlobFilter", "*.csv").load(self.folder)
            )
        return (
            self._reader(spark)
            .schema(LANDED_FILE_SCHEMA)
            .parquet(f"{self.folder}/landed_file")
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # Raise maxFileAge: by default, Spark skips files over a week older than the latest one seen.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        return (
            reader
            if self.files_per_batch is None
            else reader.option("maxFilesPerTrigger", self.files_per_batch)
        )


def _parse_feed_lines(binary_files_df: DataFrame, feed: Feed) -> DataFrame:
    return parse_lines(
        as_landed_files(binary_files_df).withColumn("feed", F.lit(feed.name)),
        exported=True,
    )


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Eagerly cache a micro-batch so that actions inside the block do not each rescan its source files."""
    with cached(batch):
        batch.write.format("noop").mode("append").save()
        yield


def rows_of(batch: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows and columns from an `Inbox.feeds` micro-batch."""
    return batch.where(F.col("feed") == feed.name).select(*feed.columns)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def updates(self, inbox: Inbox) -> DataFrame:
        """Build the streaming DataFrame, which is written in update output mode."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark may replay the last batch after a restart."""

    def start(self, inbox: Inbox, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every` (e.g. "1 hour"), or `availableNow` if None."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.updates(inbox)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, inbox: Inbox) -> None:
        """Process all available files, then stop."""
        self.start(inbox).awaitTermination()

    def _staged(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within a micro-batch. The next batch overwrites the staging directory."""
        return materialize(df, f"{self.folder}/staging")

    def _is_committed(self, batch_id: int) -> bool:
        """Return whether this batch is a replay of the last one committed to the job's snapshot."""
        return Snapshot(self.spark, self.folder).last_run.get("batch_id") == batch_id


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
