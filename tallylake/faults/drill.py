"""Test feed generation and an end-to-end drill that verifies GMV is unaffected by injected faults."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.faults.injection import (
    correct_quantities,
    delay_first_events,
    duplicate_events,
)
from tallylake.faults.synthesis import (
    DEFAULT_SEED,
    sample_scenario,
    build_feeds_from_export,
    plan_test_feed,
)
from tallylake.feeds import Bronze
from tallylake.functions.purchases import is_paid, line_total
from tallylake.operators.joins import concat
from tallylake.periods import Period
from tallylake.plans.gold import daily_sales
from tallylake.plans.silver import VersionPolicy, purchases_by_subsidiary
from tallylake.quality.audits import scenario_shares
from tallylake.sources.csv_feeds import export_bronze
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import read_bronze, write_bronze

ALL_FAULTS = ("duplicate", "correction", "late")
BY_LIFECYCLE = VersionPolicy(by_lifecycle=True)


class DrillFailed(AssertionError):
    """Raised when GMV computed from the fault-injected feeds does not match the source table."""


def build_faulted_feeds(
    export: DataFrame,
    producer_ranges: DataFrame,
    seed: int = DEFAULT_SEED,
    faults: Collection[str] = ALL_FAULTS,
) -> Bronze:
    """Build feeds from an export, injecting each purchase's sampled fault if it is listed in `faults`."""
    bronze = build_feeds_from_export(export, producer_ranges, seed)
    bronze = bronze._replace(purchases=materialize(bronze.purchases))
    scenario = sample_scenario(seed)
    if "correction" in faults:
        bronze = correct_quantities(bronze, scenario == "correction", seed).feeds
    if "duplicate" in faults:
        bronze = duplicate_events(bronze, scenario == "duplicate").feeds
    if "late" in faults:
        bronze = delay_first_events(bronze, scenario == "late", seed).feeds
    return bronze


def write_mock_feeds(
    export: DataFrame,
    producer_ranges: DataFrame,
    bronze_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write CSV feeds for the exported purchases, with sampled outcomes and all three fault types enabled.

    Returns the distribution of fault scenarios across the purchases.
    """
    feed_plan = plan_test_feed(export.where(F.col("order_date").isNotNull()), seed)
    outcome_cols = {
        "purchase_status": F.col("drawn_status"),
        "release_date": F.col("drawn_release_date"),
    }
    mock_export = feed_plan.withColumns(outcome_cols)
    export_bronze(build_faulted_feeds(mock_export, producer_ranges, seed), bronze_dir)
    return scenario_shares(feed_plan)


def run_drill(
    export: DataFrame,
    producer_ranges: DataFrame,
    bronze_dir: str,
    period: Period,
    seed: int = DEFAULT_SEED,
    policy: VersionPolicy = BY_LIFECYCLE,
) -> DataFrame:
    """Write an export as feeds with duplicate and late events, then recompute daily sales from the files.

    Raises `DrillFailed` if the result differs from the sales computed directly from the export.
    """
    write_bronze(
        build_faulted_feeds(
            export, producer_ranges, seed, faults=("duplicate", "late")
        ),
        bronze_dir,
    )
    silver = purchases_by_subsidiary(
        read_bronze(export.sparkSession, bronze_dir), policy
    )
    actual_sales = materialize(daily_sales(silver, period))

    paid = export.where(F.col("order_date").isNotNull() & is_paid()).withColumn(
        "purchase_total_value", line_total()
    )
    mismatches = (
        concat([actual_sales, daily_sales(paid, period)])
        .groupBy(*actual_sales.columns)
        .count()
        .where("count = 1")
    )
    if examples := mismatches.drop("count").orderBy("date", "subsidiary").take(2):
        raise DrillFailed(
            f"the faulted feeds and the export disagree, first in {examples}"
        )
    return actual_sales
