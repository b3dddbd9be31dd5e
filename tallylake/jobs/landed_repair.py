"""Periodic, incremental repair of gold based on the files landed since the last run."""

from __future__ import annotations

from collections import Counter
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import PURCHASE, Bronze
from tallylake.jobs.repair import backfill_dates
from tallylake.jobs.sales_state import (
    get_sales_changes,
    get_purchases_released_on,
    upsert_sales,
)
from tallylake.jobs.state import SALES_FEEDS
from tallylake.operators.joins import concat
from tallylake.sources.gold_partitions import GoldFolder, RewriteResult
from tallylake.sources.landing import rejected_lines
from tallylake.sources.ledger import FileLedger
from tallylake.sources.snapshots import Snapshot


@dataclass(frozen=True)
class RepairResult(RewriteResult):
    """A `RewriteResult` that includes the number of affected purchases per date."""

    touched_purchases: dict[str, int]


class LandedRepair:
    """Maintains the current purchases and extra info in `root` to find the dates affected by new events.

    The merged state, processed files and pending dates are committed together before gold is
    modified, so the next run can resume an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str, gold_dir: str):
        self.spark = spark
        self.root = root
        self.gold = GoldFolder(spark, gold_dir)
        self._ledger = FileLedger(spark, f"{root}/landing")

    def start_from(self, bronze: Bronze) -> None:
        """Initialize the state from the feeds that gold was built from. No-op if state already exists."""
        snapshot = Snapshot(self.spark, self.root)
        if snapshot.next_run == 1:
            sales_feeds = [
                (feed, df) for feed, df in bronze.by_feed() if feed in SALES_FEEDS
            ]
            upsert_sales(
                snapshot,
                concat(
                    df.withColumn("feed", F.lit(feed.name)) for feed, df in sales_feeds
                ),
            )
            snapshot.commit()

    def run(self, landed_files: DataFrame) -> RepairResult:
        """Merge new files and rewrite the affected purchases' old and new release dates, where already published."""
        snapshot = Snapshot(self.spark, self.root)
        if snapshot.next_run == 1:
            raise ValueError(f"{self.root} holds no state to repair from")
        pending = Counter(snapshot.last_run.get("pending", {}))
        sales_files = landed_files.where(
            F.col("feed").isin(*(feed.name for feed in SALES_FEEDS))
        )
        file_count, lines = self._ledger.take(sales_files, snapshot.next_run)
        if file_count:
            self._ledger.rejects.write(rejected_lines(lines), snapshot.next_run)
            changes = get_sales_changes(
                snapshot, upsert_sales(snapshot, lines.where(F.col("reason").isNull()))
            )
            late_changes = changes.where(
                F.col("release_date").isin(*self.gold.published())
            )
            counts_by_date = (
                late_changes.select("release_date", *PURCHASE.key)
                .distinct()
                .groupBy("release_date")
                .count()
            )
            pending.update(
                {
                    day.isoformat(): purchase_count
                    for day, purchase_count in counts_by_date.collect()
                }
            )
            snapshot.commit(files=file_count, pending=pending)
            snapshot = Snapshot(self.spark, self.root)

        dates = list(map(date.fromisoformat, pending))
        result = asdict(
            backfill_dates(
                get_purchases_released_on(snapshot, dates), self.gold.path, dates
            )
        )
        snapshot.commit(**result)
        return RepairResult(**result, touched_purchases=dict(sorted(pending.items())))
