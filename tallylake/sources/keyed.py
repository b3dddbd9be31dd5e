"""A merge-on-read table with one row per key, where updates append only the changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallylake.feeds import LONG, build_schema
from tallylake.functions.logic import holds
from tallylake.operators.joins import concat, join_null_safe, split_by_bloom_filter
from tallylake.operators.versions import latest_by_key
from tallylake.sources.snapshots import MonthlyTable, Snapshot

_UPDATES_PER_COMPACTION = 8
# Approximate size at which Spark stops broadcasting the keys of a wide table's updates.
_LARGE_UPDATE_BYTES = 64 << 20
_FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class KeyedTable:
    """Appends changed rows with their run number and resolves each key to its latest version on read.

    Reads sort only the updates and anti-join their keys against the month's base data, which is not
    shuffled as long as the updates are small enough to broadcast. For larger updates, reads shuffle only
    the keys to find duplicates, then use a Bloom filter to sort only the rows that may have a duplicate key.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    partition: str | None = None

    def read(
        self, snapshot: Snapshot, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to `months`."""
        months = snapshot.months(self._stored) if months is None else set(months)
        updated_months = months & snapshot.months(self._stored, parts=2)
        parts = [snapshot.read(self._stored, months - updated_months)]
        if updated_months:
            base, updates = snapshot.read_bulk_and_updates(self._stored, updated_months)
            if (
                snapshot.size_of_updates(self._stored, updated_months)
                < _LARGE_UPDATE_BYTES
            ):
                unique = join_null_safe(
                    base, updates.select(*self.key), self.key, "left_anti"
                )
                to_deduplicate = updates
            else:
                rows = base.unionByName(updates)
                duplicate_keys = (
                    rows.groupBy(*self.key)
                    .agg(F.count("*").alias("_rows"))
                    .where("_rows > 1")
                )
                to_deduplicate, unique = split_by_bloom_filter(
                    rows, duplicate_keys, self.key, _FILTER_WORDS
                )
            parts += [unique, self._newest(to_deduplicate)]
        return concat(parts).where(~holds(F.col("removed"))).select(*self.schema.names)

    def update(
        self, snapshot: Snapshot, rows: DataFrame, removed: Column | bool = False
    ) -> DataFrame:
        """Upsert `rows`, deleting the keys for which `removed` is true. Return the upserted rows as stored."""
        versioned_rows = rows.withColumns(
            {"run": F.lit(snapshot.next_run).cast(LONG), "removed": F.lit(removed)}
        )
        appended = snapshot.append(self._stored, versioned_rows)
        snapshot.compact(self._stored, self._newest, obsolete=holds(F.col("removed")))
        return appended.rows.where(~F.col("removed")).select(*self.schema.names)

    @property
    def _stored(self) -> MonthlyTable:
        schema = StructType(
            [*self.schema, *build_schema(run=LONG, removed=BooleanType())]
        )
        return MonthlyTable(self.name, schema, self.partition, _UPDATES_PER_COMPACTION)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.key, ["run"])
