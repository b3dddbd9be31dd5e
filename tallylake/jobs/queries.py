"""Trial runs of the jobs against the tables in a data directory.

Each run writes to a new directory under `spark.checkpoint.dir` and returns its output, so a job's
results can be inspected without modifying the lake.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.analytics.revenue import month_to_date
from tallylake.feeds import ARRIVAL_TIME, ARRIVAL_DATE, BRONZE_FEEDS, PURCHASE
from tallylake.jobs.bronze import (
    TABLE_PREFIX,
    compact_feed,
    load_landed_files,
    read_compacted_feed,
)
from tallylake.jobs.gold import (
    CATCH_UP_SCHEMA,
    VALIDATED_SCHEMA,
    update_gmv_journal,
    catch_up_gold,
    journal,
    run_validated_gold,
)
from tallylake.jobs.hourly import HourlyMerge
from tallylake.jobs.incremental import SilverStore
from tallylake.jobs.landed_repair import LandedRepair
from tallylake.jobs.silver import (
    PARTITIONED_SILVER_SCHEMA,
    RELEASE_MONTH,
    read_silver,
    store_silver,
    store_validated_silver,
)
from tallylake.operators.joins import concat, join_null_safe
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans.gold import GOLD_TABLE, counts_toward_gmv, gold_from_bronze
from tallylake.plans.silver import KEYED_SILVER_SCHEMA, SILVER_TABLE
from tallylake.quality.rules import union_with_destination
from tallylake.sources.gold_partitions import GoldFolder
from tallylake.sources.landing import REJECT_SCHEMA, parse_lines, rejected_lines
from tallylake.sources.scratch import materialize, scratch_dir
from tallylake.sources.tables import (
    read_bronze,
    read_feed,
    read_landed_files,
    register_table,
    replace_parquet,
)

# The release dates that have fully elapsed at the cutover from the feeds to the landed files.
_PRE_LANDING_PERIOD = Period(REPORTING_PERIOD.start, date(2026, 4, 14))
_UNCHECKED_COLUMNS = (
    "prod_item_id",
    "order_date",
    "release_date",
    "product_id",
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    RELEASE_MONTH,
)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into the three bronze tables and return their union."""
    load_landed_files(read_landed_files(spark, data_dir), scratch_dir(spark, "bronze"))
    loaded_df = concat(
        spark.table(TABLE_PREFIX + feed.name).withColumn("feed", F.lit(feed.name))
        for feed in BRONZE_FEEDS
    )
    lineage_cols = ["file_id", "line_no", "feed"]
    arrival_cols = [ARRIVAL_TIME, ARRIVAL_DATE]
    return loaded_df.select(
        *lineage_cols,
        *loaded_df.drop(*lineage_cols, *arrival_cols).columns,
        *arrival_cols,
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed lines that cannot be loaded, with their source location and rejection reason."""
    rejects_dir = scratch_dir(spark, "rejects")
    replace_parquet(
        rejected_lines(parse_lines(read_landed_files(spark, data_dir))), rejects_dir
    )
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects_dir)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the purchase feed and rewrite it by lake partition."""
    compacted_dir = scratch_dir(spark, "compacted")
    compact_feed(read_feed(spark, data_dir, PURCHASE), PURCHASE, compacted_dir)
    return read_compacted_feed(spark, PURCHASE, compacted_dir)


def hourly_silver_merge(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Initialize a silver store from the feeds, then merge the landed files over several runs."""
    store = SilverStore(spark, scratch_dir(spark, "silver-store"))
    store.merge(read_bronze(spark, data_dir))
    HourlyMerge(store).catch_up(read_landed_files(spark, data_dir), runs)
    return store.read()


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with validation and return each purchase's validated columns and destination."""
    output_dirs = scratch_dir(spark, "silver"), scratch_dir(spark, "quarantine")
    store_validated_silver(read_bronze(spark, data_dir), *output_dirs)
    valid_df = spark.read.schema(KEYED_SILVER_SCHEMA).parquet(output_dirs[0])
    return union_with_destination(valid_df, spark.read.parquet(output_dirs[1])).drop(
        *_UNCHECKED_COLUMNS
    )


def hourly_quarantine(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Merge the landed files with validation and return each purchase's initial and final destination."""
    store = SilverStore(spark, scratch_dir(spark, "silver-store"), validate=True)
    store.merge(read_bronze(spark, data_dir))
    initial_df = union_with_destination(store.read(), store.quarantined())
    initial_df = materialize(
        initial_df.select(
            *PURCHASE.key, F.col("destination").alias("initial_destination")
        )
    )
    HourlyMerge(store).catch_up(read_landed_files(spark, data_dir), runs)
    final_df = union_with_destination(store.read(), store.quarantined()).drop(
        *_UNCHECKED_COLUMNS
    )
    return join_null_safe(final_df, initial_df, PURCHASE.key, "left")


def bronze_driven_repair(
    spark: SparkSession, data_dir: str, period: Period = _PRE_LANDING_PERIOD
) -> DataFrame:
    """Publish gold from the feeds, then repair the dates affected by the landed files."""
    repair = LandedRepair(
        spark, scratch_dir(spark, "repair"), _prepare_gold(spark, data_dir, period).path
    )
    repair.start_from(read_bronze(spark, data_dir))
    affected_counts = repair.run(read_landed_files(spark, data_dir)).touched_purchases
    counts_by_date = F.map_from_arrays(
        F.lit(list(affected_counts)), F.lit(list(affected_counts.values()))
    ).cast("map<date, long>")
    return repair.gold.read().withColumn(
        "touched_purchases",
        F.coalesce(F.try_element_at(counts_by_date, "date"), F.lit(0)),
    )


def gmv_journal(
    spark: SparkSession,
    data_dir: str,
    period: Period = _PRE_LANDING_PERIOD,
    runs: int = 3,
) -> DataFrame:
    """Build the journal over several runs, recording each day's GMV changes for that date and earlier ones."""
    journal_dir = scratch_dir(spark, "journal")
    days = period.days()
    for batch in batched(days, max(1, math.ceil(len(days) / runs))):
        update_gmv_journal(
            read_bronze(spark, data_dir),
            journal_dir,
            Period(batch[0], batch[-1]),
            period.start,
        )
    return journal(spark, journal_dir).read()


def validated_gold_job(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Publish the GMV of valid purchases, with separate totals for quarantined purchases."""
    silver_dir, quarantine_dir, gold_dir = (
        scratch_dir(spark, name) for name in ("silver", "quarantine", "gold")
    )
    store_validated_silver(read_bronze(spark, data_dir), silver_dir, quarantine_dir)
    run_validated_gold(spark, silver_dir, quarantine_dir, gold_dir, period)
    return GoldFolder(spark, gold_dir, VALIDATED_SCHEMA).read()


def daily_gold_catchup(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backfill the daily runs for a period, so that each date holds its GMV as first published."""
    gold_dir = scratch_dir(spark, "gold")
    run_period = Period(
        period.start + timedelta(days=1), period.end + timedelta(days=1)
    )
    catch_up_gold(read_bronze(spark, data_dir), gold_dir, run_period, period.start)
    return GoldFolder(spark, gold_dir, CATCH_UP_SCHEMA).read()


def gold_table(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Publish gold, register it as a SQL table and query it for the month-to-date report."""
    _prepare_gold(spark, data_dir, period).register(GOLD_TABLE)
    return month_to_date(spark, GOLD_TABLE)


def partitioned_sink(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Publish gold partitioned by date."""
    return _prepare_gold(spark, data_dir, period).read()


def filter_one_date(
    spark: SparkSession, data_dir: str, day: date = REPORTING_PERIOD.end
) -> DataFrame:
    """Publish gold and read a single date using partition pruning."""
    return partitioned_sink(spark, data_dir).where(F.col("date") == day)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as a Parquet table."""
    return read_silver(spark, _prepare_silver(spark, data_dir))


def parquet_scan(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Write silver and read back only the rows and columns that gold needs."""
    gmv_purchases = parquet_sink(spark, data_dir).where(counts_toward_gmv(period))
    return gmv_purchases.select("release_date", "subsidiary", "purchase_total_value")


def replace_table(
    spark: SparkSession, data_dir: str, name: str = SILVER_TABLE
) -> DataFrame:
    """Write silver and register it as `name`, replacing any existing table."""
    register_table(
        spark,
        name,
        _prepare_silver(spark, data_dir),
        PARTITIONED_SILVER_SCHEMA,
        [RELEASE_MONTH],
    )
    return spark.table(name).drop(RELEASE_MONTH)


def _prepare_silver(spark: SparkSession, data_dir: str) -> str:
    silver_dir = scratch_dir(spark, "silver")
    store_silver(read_bronze(spark, data_dir), silver_dir)
    return silver_dir


def _prepare_gold(spark: SparkSession, data_dir: str, period: Period) -> GoldFolder:
    gold = GoldFolder(spark, scratch_dir(spark, "gold"))
    gold.publish(gold_from_bronze(read_bronze(spark, data_dir), period))
    return gold
