"""Gold table storage, with one Parquet partition per date."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.feeds import DATE, DOUBLE, STRING, build_schema
from tallylake.periods import Period
from tallylake.session import run_concurrently
from tallylake.sources.tables import (
    empty_table,
    read_or_empty,
    register_table,
    replace_parquet,
)

GOLD_SCHEMA = build_schema(date=DATE, subsidiary=STRING, gmv=DOUBLE)


@dataclass(frozen=True)
class PublishResult:
    """The dates added by a run and the gold table's total row count after it."""

    dates: list[date]
    gold_rows: int


@dataclass(frozen=True)
class RewriteResult:
    """The dates whose partitions were overwritten with new rows, and those that were emptied."""

    rewritten: list[date]
    withdrawn: list[date]


@dataclass(frozen=True)
class GoldFolder:
    """Daily metrics stored as single-file `date=yyyy-MM-dd` partitions. Assumes a single writer.

    A date is published if its partition contains committed rows. A partition that is empty, or has only
    temporary files from an interrupted write, counts as unpublished and is filled by the next run.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: GOLD_SCHEMA)
    day_column: str = "date"

    def read(self) -> DataFrame:
        """Read all published rows. Filtering on `date` enables partition pruning."""
        return read_or_empty(self.spark, self.path, self.schema).select(
            *self.schema.names
        )

    def published(self) -> dict[date, int]:
        """Return the row count for each published date."""
        return dict(self.read().groupBy(self.day_column).count().collect())

    def publish(self, metrics: DataFrame) -> PublishResult:
        """Write the unpublished dates in `metrics`, leaving all other partitions untouched.

        The filter is pushed down into the plan of `metrics`, so published dates are not aggregated again.
        """
        published_counts = self.published()
        dates, row_count = self._write(
            metrics.where(~F.col(self.day_column).isin(*published_counts))
        )
        return PublishResult(dates, row_count + sum(published_counts.values()))

    def publish_missing(
        self, period: Period, compute_metrics: Callable[[list[date]], DataFrame]
    ) -> PublishResult:
        """Backfill the unpublished dates in `period` with the output of `compute_metrics`."""
        published_counts = self.published()
        dates, row_count = self._write(
            compute_metrics(
                [day for day in period.days() if day not in published_counts]
            )
        )
        return PublishResult(dates, row_count + sum(published_counts.values()))

    def rewrite(self, metrics: DataFrame, dates: Collection[date]) -> RewriteResult:
        """Overwrite the partitions for `dates` with their rows in `metrics`, leaving all others untouched.

        A published date with no new rows is withdrawn by writing an empty partition. It then returns
        no rows and counts as unpublished.
        """
        date_filter = F.col(self.day_column).isin(*dates)
        published = [
            day
            for (day,) in self.read()
            .where(date_filter)
            .select(self.day_column)
            .distinct()
            .collect()
        ]
        rewritten, _ = self._write(metrics.where(date_filter))
        withdrawn = sorted(set(published) - set(rewritten))
        empty_df = empty_table(self.spark, self.schema).drop(self.day_column)
        partition_paths = [f"{self.path}/{self.day_column}={day}" for day in withdrawn]
        run_concurrently(
            self.spark,
            [partial(replace_parquet, empty_df, path) for path in partition_paths],
        )
        return RewriteResult(rewritten, withdrawn)

    def register(self, name: str) -> None:
        """Register the table and its partitions in the catalog. Call again to pick up new dates."""
        register_table(
            self.spark, name, self.path, self.schema, partition_by=[self.day_column]
        )

    def _write(self, metrics: DataFrame) -> tuple[list[date], int]:
        """Overwrite the partitions present in `metrics` in a single job.

        Dynamic partition overwrite stages each job separately and moves whole partitions into place.
        Append mode would also commit the output of completed tasks left over from an interrupted job.
        """
        observation = Observation()
        (
            metrics.select(*self.schema.names)
            .repartition(self.spark.sparkContext.defaultParallelism, self.day_column)
            .sortWithinPartitions(self.day_column, F.asc_nulls_last("subsidiary"))
            .observe(
                observation,
                F.collect_set(self.day_column).alias("dates"),
                F.count("*").alias("rows"),
            )
            .write.partitionBy(self.day_column)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path)
        )
        return sorted(observation.get["dates"]), observation.get["rows"]
