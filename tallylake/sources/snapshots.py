"""Month-partitioned Parquet tables with atomic multi-table commits.

Each month's files are stored in numbered slots, `<table>/month=m/slot=s`. A run writes to the next slot
of each month it changes, then commits a single manifest file listing the active slots. Readers use the
latest manifest, so they never see an interrupted run. Slots are reused round-robin, which bounds
storage and gives readers a grace period of one more run to finish.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.sources.files import RunLog, size_of
from tallylake.sources.tables import empty_table

_FALLBACK_MONTH = 0
# One slot for the current run to write to, and one retained for slow readers.
_SPARE_SLOTS = 2
# Rewrite a month's base data only once its updates reach this fraction of the base size.
_REWRITE_THRESHOLD = 0.25


def storage_month(partition_col: Column | str | None) -> Column:
    """Derive a row's storage month from its lake partition column.

    Values other than a valid yyyymm in this century share one fallback partition, so a table has
    at most 1,201 month partitions regardless of its data.
    """
    if partition_col is None:
        return F.lit(_FALLBACK_MONTH)
    value = F.col(partition_col) if isinstance(partition_col, str) else partition_col
    is_valid_month = value.between(200001, 209912) & (value % 100).between(1, 12)
    return F.when(is_valid_month, value).otherwise(_FALLBACK_MONTH)


def collect_storage_months(rows: DataFrame, partition_col: str) -> set[int]:
    """Collect the distinct storage months for a lake partition column."""
    return set(rows.agg(F.collect_set(storage_month(partition_col))).first()[0])


@dataclass(frozen=True)
class MonthlyTable:
    """A table in a snapshot. Without a lake partition column, it is stored as a single month partition.

    A month is full once it contains `max_parts` writes, and must then be compacted or replaced.
    """

    name: str
    schema: StructType
    partition: str | None = None
    max_parts: int = 1


class AppendResult(NamedTuple):
    """The appended rows as stored, the months they were written to and the row count."""

    rows: DataFrame
    months: set[int]
    count: int


class Snapshot:
    """The tables under `root` as of the last committed run, plus changes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._log = RunLog(spark, f"{root}/_runs")
        self.last_run = self._log.last()
        self._slots: dict[str, dict[int, list[int]]] = defaultdict(dict)
        self._slots.update(
            {
                name: dict(months)
                for name, months in self.last_run.get("slots", {}).items()
            }
        )
        self._committed = defaultdict(
            dict, {name: dict(months) for name, months in self._slots.items()}
        )

    @property
    def next_run(self) -> int:
        """The run number that `commit` will assign to this run."""
        return self.last_run["run"] + 1

    def months(self, table: MonthlyTable, parts: int = 1) -> set[int]:
        """Return the table's months that contain at least `parts` writes."""
        return {
            month
            for month, slots in self._slots[table.name].items()
            if len(slots) >= parts
        }

    def read(
        self, table: MonthlyTable, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table. If `months` is given, only files in those partitions are listed or opened."""
        slot_map = self._slots[table.name]
        return self._read(
            table,
            {
                month: slot_map[month]
                for month in slot_map
                if months is None or month in months
            },
        )

    def read_committed(self, table: MonthlyTable, months: Collection[int]) -> DataFrame:
        """Read the given months as of the last committed run."""
        slot_map = self._committed[table.name]
        return self._read(
            table, {month: slot_map[month] for month in slot_map if month in months}
        )

    def read_bulk_and_updates(
        self, table: MonthlyTable, months: Collection[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the base data (first write) and updates (later appends) of the given months, which must exist."""
        slot_map = self._slots[table.name]
        base, updates = (
            {month: slot_map[month][part] for month in months}
            for part in (slice(1), slice(1, None))
        )
        return self._read(table, base), self._read(table, updates)

    def size_of_updates(self, table: MonthlyTable, months: Collection[int]) -> int:
        """Return the total bytes appended since the first write of the given months, which must exist."""
        slot_map = self._slots[table.name]
        return sum(
            size_of(self.spark, path)
            for month in months
            for path in self._folders(table, month, slot_map)[1:]
        )

    def append(self, table: MonthlyTable, rows: DataFrame) -> AppendResult:
        """Append `rows` to the table."""
        (new_slots, row_count), slot_map = (
            self._write(table, rows),
            self._slots[table.name],
        )
        slot_map.update(
            {
                month: slot_map.get(month, []) + slots
                for month, slots in new_slots.items()
            }
        )
        return AppendResult(self._read(table, new_slots), set(new_slots), row_count)

    def replace(
        self,
        table: MonthlyTable,
        rows: DataFrame,
        months: Collection[int] | None = None,
    ) -> None:
        """Overwrite the given months with `rows`, or the whole table if `months` is None."""
        (new_slots, _), slot_map = self._write(table, rows), self._slots[table.name]
        retained_slots = (
            {}
            if months is None
            else {month: slot_map[month] for month in slot_map if month not in months}
        )
        self._slots[table.name] = retained_slots | new_slots

    def compact(
        self,
        table: MonthlyTable,
        deduplicate: Callable[[DataFrame], DataFrame],
        obsolete: Column | bool = False,
    ) -> None:
        """Compact full months, using `deduplicate` to keep only the latest rows.

        While updates are small, a minor compaction merges only the updates, keeping the cost proportional to
        the changes. Tombstones (rows matching `obsolete`) are dropped only in a major compaction, which also
        merges the base data they mask.
        """
        slot_map = self._slots[table.name]
        full_months = self.months(table, table.max_parts)
        sizes = {
            month: [
                size_of(self.spark, path)
                for path in self._folders(table, month, slot_map)
            ]
            for month in full_months
        }
        if minor_months := {
            month
            for month, (base, *updates) in sizes.items()
            if sum(updates) < _REWRITE_THRESHOLD * base
        }:
            new_slots, _ = self._write(
                table, deduplicate(self.read_bulk_and_updates(table, minor_months)[1])
            )
            slot_map.update(
                {
                    month: slot_map[month][:1] + slots
                    for month, slots in new_slots.items()
                }
            )
        if major_months := full_months - minor_months:
            self.replace(
                table,
                deduplicate(self.read(table, major_months)).where(~F.lit(obsolete)),
                major_months,
            )

    def commit(self, **metadata: Any) -> int:
        """Atomically make all changes visible to readers and return the run number."""
        slots = {name: sorted(months.items()) for name, months in self._slots.items()}
        self._log.record(self.next_run, slots=slots, **metadata)
        return self.next_run

    def _folders(
        self, table: MonthlyTable, month: int, slot_map: Mapping[int, list[int]]
    ) -> list[str]:
        return [
            f"{self._root}/{table.name}/month={month}/slot={slot}"
            for slot in slot_map[month]
        ]

    def _read(
        self, table: MonthlyTable, slot_map: Mapping[int, list[int]]
    ) -> DataFrame:
        paths = [
            path for month in slot_map for path in self._folders(table, month, slot_map)
        ]
        if not paths:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _next_slot(self, table: MonthlyTable, month: int) -> int:
        """Return the month's next slot in the ring, skipping those used by this run or the last committed one."""
        active_slots = self._slots[table.name][month]
        ring_size = table.max_parts + _SPARE_SLOTS
        in_use = {*active_slots, *self._committed[table.name].get(month, ())}
        return next(
            slot
            for step in range(1, ring_size)
            if (slot := (active_slots[-1] + step) % ring_size) not in in_use
        )

    def _write(
        self, table: MonthlyTable, rows: DataFrame
    ) -> tuple[dict[int, list[int]], int]:
        """Write each row to the next slot of its month; return the slots written and the row count."""
        next_slots = {
            month: self._next_slot(table, month) for month in self._slots[table.name]
        }
        slot_lookup = F.expr(
            f"map({', '.join(f'{month}, {slot}' for month, slot in next_slots.items())})"
        )
        observation = Observation()
        (
            rows.select(
                *table.schema.names, storage_month(table.partition).alias("month")
            )
            .withColumn(
                "slot",
                F.coalesce(
                    F.try_element_at(slot_lookup.cast("map<long, int>"), "month"),
                    F.lit(0),
                ),
            )
            .observe(
                observation,
                F.collect_set("month").alias("months"),
                F.count("*").alias("rows"),
            )
            .write.partitionBy("month", "slot")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{self._root}/{table.name}")
        )
        return {
            month: [next_slots.get(month, 0)] for month in observation.get["months"]
        }, observation.get["rows"]
