"""Parquet I/O for job outputs and for the `<name>.parquet` tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.feeds import (
    DATE,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    Bronze,
    Feed,
    build_schema,
)
from tallylake.session import run_concurrently
from tallylake.sources import files

LANDED_FILE_SCHEMA = build_schema(
    file_id=LONG, feed=STRING, landed_at=TIMESTAMP_NTZ, csv_text=STRING
)
PRODUCER_RANGE_SCHEMA = build_schema(
    producer_id=LONG, first_product_id=LONG, last_product_id=LONG
)
EXPORT_SCHEMA = build_schema(
    purchase_id=LONG,
    buyer_id=LONG,
    product_id=LONG,
    item_quantity=LONG,
    purchase_value=DOUBLE,
    order_date=DATE,
    release_date=DATE,
    purchase_status=STRING,
    subsidiary=STRING,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from the data directory. Passing a schema avoids a schema inference job."""
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.parquet(path)
        if schema is None
        else spark.read.schema(schema).parquet(path).select(*schema.names)
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all raw rows of one feed."""
    return read_table(spark, data_dir, feed.name, feed.schema)


def read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """Read all raw rows of the three bronze feeds."""
    return Bronze.load(partial(read_feed, spark, data_dir))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files in the landing zone, one row per file."""
    return read_table(spark, data_dir, "landed_file", LANDED_FILE_SCHEMA)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases from a system without a change feed, one denormalized row each in its final state."""
    return read_table(spark, data_dir, "purchase_export", EXPORT_SCHEMA)


def read_producer_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inclusive range of product IDs owned by each producer."""
    return read_table(spark, data_dir, "producer_range", PRODUCER_RANGE_SCHEMA)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_table(spark, schema)
    )


def replace_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Overwrite the table at `path` and return the row count observed during the write."""
    files.require_replaceable(rows.sparkSession, path, partition_by)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write.partitionBy(
        *partition_by
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return observation.get["rows"]


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` at `path` for reuse within a run. The next run overwrites the path."""
    replace_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bronze(bronze: Bronze, data_dir: str) -> None:
    """Overwrite the three bronze feeds in the data directory."""
    writes = [
        partial(replace_parquet, rows, f"{data_dir}/{feed.name}.parquet")
        for feed, rows in bronze.by_feed()
    ]
    run_concurrently(bronze.purchases.sparkSession, writes)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as the external table `name`, replacing any previous registration.

    Only catalog entries change. A managed table is never replaced, since that would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION :path",
        {"name": name, "path": files.qualify_path(spark, path)},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
