"""Incrementally merge batches of events into the silver table.

Every key includes the lake partition, so a merge reads only the months that contain affected purchases.
Only the affected purchases are rejoined and written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.feeds import (
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    EXTRA_INFO,
    ITEM,
    PURCHASE,
    STRING,
    Bronze,
)
from tallylake.functions.logic import all_not_null
from tallylake.jobs.state import (
    SALES_FEEDS,
    can_broadcast,
    broadcast_if_small,
    filter_by_purchase_keys,
    get_state_table,
    upsert_feeds,
    union_stored_versions,
)
from tallylake.operators.joins import concat, join_null_safe
from tallylake.plans.silver import (
    KEYED_SILVER_SCHEMA,
    VersionPolicy,
    current,
    current_purchases,
    join_current,
)
from tallylake.quality.rules import FAILED_RULES, failed_rules, silver_rules
from tallylake.session import run_concurrently
from tallylake.sources.batches import BatchTable
from tallylake.sources.keyed import KeyedTable
from tallylake.sources.snapshots import AppendResult, Snapshot, storage_month
from tallylake.sources.tables import materialize

_SILVER = KeyedTable("silver", KEYED_SILVER_SCHEMA, PURCHASE.key, PURCHASE.partition)
_QUARANTINE = KeyedTable(
    "quarantine",
    StructType([*KEYED_SILVER_SCHEMA, StructField(FAILED_RULES, STRING)]),
    PURCHASE.key,
    PURCHASE.partition,
)
_CONTENT = [
    field
    for field in KEYED_SILVER_SCHEMA
    if field.name not in (ARRIVAL_TIME, ARRIVAL_DATE)
]
CHANGE_SCHEMA = StructType([*_CONTENT, StructField("operation", STRING)])


def get_silver_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changed rows of `new_df`, labeled `insert` or `update`. Arrival columns are not compared."""
    content = F.struct(
        *(field.name for field in _CONTENT if field.name not in PURCHASE.key)
    )
    return (
        join_null_safe(
            new_df,
            old_df.select(*PURCHASE.key, content.alias("before")),
            PURCHASE.key,
            "left",
        )
        .where(~content.eqNullSafe(F.col("before")))
        .withColumn(
            "operation", F.when(F.col("before").isNull(), "insert").otherwise("update")
        )
        .select(*CHANGE_SCHEMA.names)
    )


class _MergeScope(NamedTuple):
    """The purchases affected by a merge: their keys, an upper bound on their count, and their months.

    `links` pairs each purchase month with the item months its purchases have referenced. The store
    persists this small set so that a merge can prune irrelevant partitions. `indirect` holds the keys
    that the batch affects through an item or extra info.
    """

    keys: DataFrame
    count: int
    months: set[int]
    links: set[tuple[int, int]]
    indirect: DataFrame | None = None


@dataclass(frozen=True)
class SilverStore:
    """Stores the state of the three feeds and the derived silver table in one directory.

    With `track_changes`, each merge also writes a change feed for downstream consumers. With
    `validate`, every purchase is either in silver or, while it fails a rule, in quarantine. Neither
    `validate` nor `by_lifecycle` (see `VersionPolicy`) can change after the first merge.
    """

    spark: SparkSession
    root: str
    track_changes: bool = False
    by_lifecycle: bool = False
    validate: bool = False

    def __post_init__(self) -> None:
        if self.track_changes and self.validate:
            raise ValueError(
                "changes are inserts and updates, and cannot tell of a move to the quarantine"
            )

    def read(self) -> DataFrame:
        """Read the silver table as of the last completed merge."""
        return _SILVER.read(Snapshot(self.spark, self.root))

    def quarantined(self) -> DataFrame:
        """Read the full rows and `failed_rules` of invalid purchases as of the last completed merge."""
        return _QUARANTINE.read(Snapshot(self.spark, self.root))

    def last_merged_at(self) -> datetime | None:
        """Return the completion time of the last merge, or None if no merge has completed."""
        recorded_at = Snapshot(self.spark, self.root).last_run.get("recorded_at")
        return datetime.fromisoformat(recorded_at) if recorded_at else None

    def changes(self, run_id: int) -> DataFrame:
        """Return the purchases inserted or updated by a completed merge, with their new values."""
        if run_id >= Snapshot(self.spark, self.root).next_run:
            raise ValueError(f"merge {run_id} has not completed")
        return self._changes.read_batch(run_id)

    def merge(
        self,
        batch: Bronze,
        follow: Callable[[Snapshot, DataFrame], None] | None = None,
        **metadata: Any,
    ) -> int:
        """Merge a batch, record the run with `metadata` and return the run ID.

        The `follow` callback receives the silver rows of the affected purchases before (`sign` -1) and
        after (`sign` 1) the merge. Its writes to the snapshot are committed together with silver.
        """
        snapshot = Snapshot(self.spark, self.root)
        settings = {"by_lifecycle": self.by_lifecycle, "validate": self.validate}
        for name, value in settings.items():
            if snapshot.next_run > 1 and snapshot.last_run.get(name, False) != value:
                raise ValueError(
                    f"the store in {self.root} was built with {name}={not value}"
                )

        policy = VersionPolicy(by_lifecycle=self.by_lifecycle)
        appended = upsert_feeds(snapshot, batch.by_feed(), policy)
        scope = self._scope(snapshot, *appended)
        if snapshot.next_run == 1:
            rebuilt_df = join_current(Bronze(*(result.rows for result in appended)))
        else:
            rebuilt_df = join_current(
                _read_affected_state(snapshot, scope, appended[0].rows, policy)
            )
        old_df = (
            filter_by_purchase_keys(_SILVER.read(snapshot, scope.months), scope.keys)
            if self.track_changes or follow
            else None
        )
        new_df = (
            self._sort_out(snapshot, scope, rebuilt_df)
            if self.validate
            else _SILVER.update(snapshot, rebuilt_df)
        )
        if self.track_changes:
            self._changes.write(get_silver_changes(old_df, new_df), snapshot.next_run)
        if follow:
            follow(
                snapshot,
                concat(
                    [
                        old_df.withColumn("sign", F.lit(-1)),
                        new_df.withColumn("sign", F.lit(1)),
                    ]
                ),
            )
        return snapshot.commit(**settings, month_links=sorted(scope.links), **metadata)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/changes", CHANGE_SCHEMA)

    def _scope(
        self,
        snapshot: Snapshot,
        purchases: AppendResult,
        items: AppendResult,
        extra_info: AppendResult,
    ) -> _MergeScope:
        """Find the purchases whose key is in the batch, plus stored purchases whose item is in the batch."""
        month = storage_month(PURCHASE.partition)
        link = F.when(
            all_not_null(*ITEM.key), F.struct(month, storage_month(ITEM.partition))
        )
        if snapshot.next_run == 1:
            month_pairs = purchases.rows.agg(F.collect_set(link)).first()[0]
            return _MergeScope(
                purchases.rows,
                purchases.count,
                purchases.months,
                set(map(tuple, month_pairs)),
            )

        links = set(map(tuple, snapshot.last_run["month_links"]))
        affected_dfs = [
            result.rows.withColumn("by_item", F.lit(False))
            for result in (purchases, extra_info)
        ]
        if linked_months := {
            month for month, item_month in links if item_month in items.months
        }:
            item_keys = broadcast_if_small(items.rows.select(*ITEM.key), items.count)
            stored_df = snapshot.read_committed(
                get_state_table(PURCHASE), linked_months
            )
            affected_dfs.append(
                stored_df.join(item_keys, list(ITEM.key), "left_semi").withColumn(
                    "by_item", F.lit(True)
                )
            )

        observation = Observation()
        metric_exprs = (
            F.count("*").alias("count"),
            F.collect_set(month).alias("months"),
            F.collect_set(link).alias("links"),
        )
        affected_df = (
            concat(affected_dfs)
            .select(*PURCHASE.key, *ITEM.key, "by_item")
            .observe(observation, *metric_exprs)
        )
        keys_via_items = materialize(
            affected_df.where("by_item").select(*PURCHASE.key), f"{self.root}/affected"
        )
        metrics = observation.get
        links.update(map(tuple, metrics["links"]))
        indirect_keys = keys_via_items.unionByName(
            extra_info.rows.select(*PURCHASE.key)
        )
        keys = broadcast_if_small(
            indirect_keys.unionByName(purchases.rows.select(*PURCHASE.key)),
            metrics["count"],
        )
        return _MergeScope(
            keys, metrics["count"], set(metrics["months"]), links, indirect_keys
        )

    def _sort_out(
        self, snapshot: Snapshot, scope: _MergeScope, rebuilt_df: DataFrame
    ) -> DataFrame:
        """Upsert each purchase into silver or quarantine and delete it from the other; return the valid rows."""
        validated_df = materialize(
            rebuilt_df.withColumn(FAILED_RULES, failed_rules(silver_rules())),
            f"{self.root}/judged",
        )
        is_valid = F.col(FAILED_RULES).isNull()
        corrected_df = filter_by_purchase_keys(
            validated_df.where(is_valid), _QUARANTINE.read(snapshot, scope.months)
        )
        updates = [
            partial(_SILVER.update, snapshot, validated_df, removed=~is_valid),
            partial(
                _QUARANTINE.update,
                snapshot,
                validated_df.where(~is_valid).unionByName(corrected_df),
                removed=is_valid,
            ),
        ]
        return run_concurrently(self.spark, updates)[0]


def _read_affected_state(
    snapshot: Snapshot,
    scope: _MergeScope,
    upserted_df: DataFrame,
    policy: VersionPolicy,
) -> Bronze:
    """Read the current rows of the affected purchases and of the items and extra info they may join to.

    Extra info is not filtered by key when the keys are too many to broadcast, as that would add a second shuffle.
    """
    purchases, extra_info = (
        snapshot.read(get_state_table(feed), scope.months) for feed in SALES_FEEDS
    )
    if can_broadcast(scope.count):
        purchases, extra_info = (
            filter_by_purchase_keys(df, scope.keys) for df in (purchases, extra_info)
        )
    else:
        stored_df = snapshot.read_committed(get_state_table(PURCHASE), scope.months)
        purchases = union_stored_versions(upserted_df, stored_df, scope.indirect)
    purchases = current_purchases(purchases, policy)
    items = snapshot.read(
        get_state_table(ITEM),
        {item_month for month, item_month in scope.links if month in scope.months},
    )
    item_keys = broadcast_if_small(purchases.select(*ITEM.key).distinct(), scope.count)
    items = items.join(item_keys, list(ITEM.key), "left_semi")
    return Bronze(purchases, current(items, ITEM), current(extra_info, EXTRA_INFO))
