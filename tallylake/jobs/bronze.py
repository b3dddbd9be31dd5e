"""Bronze layer jobs: load landed files, append to a feed and compact a feed."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.feeds import BRONZE_FEEDS, LONG, Feed
from tallylake.session import run_concurrently
from tallylake.sources.landing import accepted_lines, parse_lines, rejected_lines
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import register_table, replace_parquet

log = logging.getLogger(__name__)

TABLE_PREFIX = "bronze_"
REJECTS = "rejects"


def load_landed_files(
    landed_df: DataFrame, bronze_dir: str, table_prefix: str = TABLE_PREFIX
) -> dict[str, int]:
    """Overwrite the bronze tables with the contents of the landed files, and return their row counts.

    Each feed is written to `<name>.parquet` and registered as the table `<table_prefix><name>`.
    Malformed lines are stored the same way under the name `rejects`.
    """
    spark = landed_df.sparkSession

    def write_and_register(name: str, df: DataFrame) -> int:
        path = f"{bronze_dir}/{name}.parquet"
        row_count = replace_parquet(df, path)
        register_table(spark, table_prefix + name, path, df.schema)
        return row_count

    parsed_df = materialize(parse_lines(landed_df))
    tables = {feed.name: accepted_lines(parsed_df, feed) for feed in BRONZE_FEEDS} | {
        REJECTS: rejected_lines(parsed_df)
    }
    row_counts = run_concurrently(
        spark, [partial(write_and_register, name, df) for name, df in tables.items()]
    )
    counts_by_table = dict(zip(tables, row_counts, strict=True))
    log.info("Loaded landed lines: %s", counts_by_table)
    return counts_by_table


def append_landed_files(landed_df: DataFrame, feed: Feed, feed_dir: str) -> None:
    """Append the valid lines of a feed's landed files to the stored feed, as new files.

    Each appended row keeps its `file_id`. Nothing is deduplicated, even if a file is appended
    twice; duplicates are handled in silver.
    """
    parsed_df = parse_lines(landed_df.where(F.col("feed") == feed.name))
    accepted_lines(parsed_df, feed).drop("line_no").write.mode("append").parquet(
        feed_dir
    )


def read_appended_feed(spark: SparkSession, feed: Feed, feed_dir: str) -> DataFrame:
    """Read a stored feed with `file_id`, which is null for rows that did not come from a landed file."""
    return spark.read.schema(_extend_schema(feed, "file_id")).parquet(feed_dir)


def compact_feed(events_df: DataFrame, feed: Feed, output_dir: str) -> int:
    """Deduplicate a feed and write it by lake partition, with each row's occurrence count in `copies`.

    Rebalancing splits a large lake partition across tasks and coalesces a small one into one file.
    Returns the number of rows written.
    """
    deduplicated_df = events_df.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    return replace_parquet(
        deduplicated_df.hint("rebalance", feed.partition),
        output_dir,
        partition_by=[feed.partition],
    )


def read_compacted_feed(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    """Read the output of `compact_feed`, restoring the feed's column order."""
    schema = _extend_schema(feed, "copies")
    return spark.read.schema(schema).parquet(output_dir).select(*schema.names)


def _extend_schema(feed: Feed, column: str) -> StructType:
    return StructType([*feed.schema, StructField(column, LONG)])
