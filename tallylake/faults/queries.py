"""Fault injection queries over the tables in a data directory.

The faulted feeds are written as a separate data directory, to `output_dir` if one is given and
otherwise under `spark.checkpoint.dir`, so that any other query can be run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.faults import injection, synthesis
from tallylake.faults.drill import run_drill, write_mock_feeds
from tallylake.faults.synthesis import DEFAULT_SEED
from tallylake.feeds import ARRIVAL_TIME, ARRIVAL_DATE, EXTRA_INFO, ITEM
from tallylake.operators.joins import concat
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.sources.scratch import scratch_dir
from tallylake.sources.tables import (
    read_bronze,
    read_export,
    read_producer_ranges,
    write_bronze,
)


def assign_weighted(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each exported purchase a final status and a fault scenario by deterministic weighted sampling."""
    return synthesis.plan_test_feed(
        read_export(spark, data_dir).select("purchase_id", "order_date"), seed
    )


def expand_lifecycle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the change events that would have led to each exported purchase's final state."""
    return synthesis.generate_lifecycle_events(
        read_export(spark, data_dir), seed
    ).select(
        "purchase_id",
        "event_no",
        "purchase_partition",
        "order_date",
        "release_date",
        "purchase_status",
        "purchase_total_value",
        ARRIVAL_TIME,
        ARRIVAL_DATE,
    )


def split_feeds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the item row and the extra-info row for each exported purchase."""
    feeds = zip(
        (ITEM, EXTRA_INFO),
        synthesis.build_item_and_extra_info_feeds(read_export(spark, data_dir), seed),
        strict=True,
    )
    combined_df = concat(
        df.select(F.lit(feed.name).alias("feed"), *feed.record_key(), "*")
        for feed, df in feeds
    )
    payload_columns = ["product_id", "item_quantity", "purchase_value", "subsidiary"]
    return combined_df.select(
        "feed",
        "record_id",
        "record_partition",
        *payload_columns,
        ARRIVAL_TIME,
        ARRIVAL_DATE,
    )


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Duplicate the events of sampled purchases in all three feeds; return per-key row counts before and after."""
    is_selected = injection.sample_purchases(fraction, seed)
    return _write_feeds_and_get_report(
        injection.duplicate_events(read_bronze(spark, data_dir), is_selected),
        output_dir,
    )


def inject_corrections(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a version with a new quantity and total to sampled purchases; return old and new values."""
    is_selected = injection.sample_purchases(fraction, seed)
    return _write_feeds_and_get_report(
        injection.correct_quantities(read_bronze(spark, data_dir), is_selected, seed),
        output_dir,
    )


def inject_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.10,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Delay the first purchase and extra-info events of sampled purchases; return old and new arrival times."""
    is_selected = injection.sample_purchases(fraction, seed)
    return _write_feeds_and_get_report(
        injection.delay_first_events(read_bronze(spark, data_dir), is_selected, seed),
        output_dir,
    )


def mock_feeds(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the export as CSV feeds with sampled statuses and faults; return the fault distribution."""
    export_df = read_export(spark, data_dir)
    producer_ranges_df = read_producer_ranges(spark, data_dir)
    return write_mock_feeds(
        export_df, producer_ranges_df, output_dir or scratch_dir(spark, "mock"), seed
    )


def fault_drill(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build faulted feeds from the export and recompute daily GMV; fail if it does not match the export's."""
    export_df = read_export(spark, data_dir)
    producer_ranges_df = read_producer_ranges(spark, data_dir)
    return run_drill(
        export_df, producer_ranges_df, scratch_dir(spark, "drill"), period, seed
    )


def _write_feeds_and_get_report(
    result: injection.InjectionResult, output_dir: str | None
) -> DataFrame:
    write_bronze(
        result.feeds, output_dir or scratch_dir(result.report.sparkSession, "faulted")
    )
    return result.report
