"""Tests for incremental merges of batches and landed files into the silver store."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallylake.feeds import APPROVED, BRONZE_FEEDS, ITEM, STARTED
from tallylake.jobs.gold import CATCH_UP_SCHEMA, run_gold, run_scheduled_gold
from tallylake.jobs.hourly import HourlyMerge
from tallylake.jobs.incremental import SilverStore
from tallylake.jobs.landed_repair import LandedRepair, RepairResult
from tallylake.jobs.silver import SilverNotReady
from tallylake.jobs.state import get_state_table, upsert_feeds
from tallylake.periods import REPORTING_PERIOD
from tallylake.plans.gold import gold_from_bronze
from tallylake.plans.silver import current
from tallylake.plans.sql import KEYED_SILVER
from tallylake.sources.gold_partitions import GoldFolder
from tallylake.sources.keyed import KeyedTable
from tallylake.sources.landing import read_landing_folder
from tallylake.sources.snapshots import Snapshot
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_parquet_mtimes,
    get_physical_plan,
)
from tests.samples import at, day, extra, feeds, create_df, item, landed_files, purchase


@pytest.fixture
def store(spark, tmp_path):
    """Return a silver store with purchase 1 in the January partition and purchase 2 in February (item in March)."""
    silver_store = SilverStore(spark, str(tmp_path / "silver"), track_changes=True)
    purchases = [
        purchase(1),
        purchase(2, purchase_partition=202602, prod_item_partition=202603),
    ]
    silver_store.merge(
        feeds(
            spark, purchases, [item(1), item(2, prod_item_partition=202603)], [extra(1)]
        )
    )
    return silver_store


def select_summary_columns(silver_df):
    return silver_df.select("purchase_id", "item_quantity", "subsidiary")


def make_subsidiary_file(landing_time, subsidiary, arrival_time):
    # Synthetic test data; the last line is intentionally malformed.
    content = f"purchase_id,purchase_partition,subsidiary,transaction_datetime\n1,202601,{subsidiary},2026-{arrival_time}:00\nx"
    return "purchase_extra_info", landing_time, content


def test_item_update_refreshes_its_purchases_without_rewriting_other_partitions(
    spark, store
):
    def get_january_mtimes():
        return {
            path: mtime
            for path, mtime in get_parquet_mtimes(store.root).items()
            if "month=202601" in path.parts
        }

    mtimes_before = get_january_mtimes()
    run_id = store.merge(
        feeds(
            spark,
            items=[
                item(2, quantity=5, arrived="03-01 10:00", prod_item_partition=202603)
            ],
        )
    )
    assert_rows_equal(
        select_summary_columns(store.read()), [(1, 2, "nacional"), (2, 5, None)]
    )
    assert_rows_equal(
        store.changes(run_id).select("purchase_id", "operation"), [(2, "update")]
    )
    assert mtimes_before and get_january_mtimes() == mtimes_before


@pytest.mark.parametrize("limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_incremental_merges_match_full_rebuild(
    spark, tmp_path, messy, messy_dir, monkeypatch, limit
):
    monkeypatch.setattr("tallylake.jobs.state._MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr("tallylake.sources.keyed._UPDATES_PER_COMPACTION", 3)
    monkeypatch.setattr("tallylake.jobs.state._UPSERTS_PER_COMPACTION", 2)
    store = SilverStore(spark, str(tmp_path))
    for batch_index in range(3):
        store.merge(
            feeds(spark, *(messy[feed.name][batch_index::3] for feed in BRONZE_FEEDS))
        )
    assert_matches_sql(store.read(), KEYED_SILVER, messy_dir)


def test_late_record_does_not_shuffle_its_month_partition(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mock_update = Mock()
    monkeypatch.setattr(KeyedTable, "update", mock_update)
    SilverStore(spark, store.root).merge(feeds(spark, [purchase(3)]))
    plan = get_physical_plan(mock_update.call_args.args[1])
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan)) >= 3
    assert not re.search("SortMergeJoin .* Left(Anti|Semi)", plan)


def test_large_batch_shuffles_purchases_and_extra_info_by_key_once(
    spark, store, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("tallylake.jobs.state._MAX_BROADCAST_KEYS", 0)
    mock_update = Mock()
    monkeypatch.setattr(KeyedTable, "update", mock_update)
    SilverStore(spark, store.root).merge(
        feeds(spark, [purchase(3)], [item(3)], [extra(3), extra(4)])
    )
    rebuilt_df = mock_update.call_args.args[1]
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\((?:coalesce\()?purchase_id",
                get_physical_plan(rebuilt_df),
            )
        )
        == 2
    )
    assert_rows_equal(select_summary_columns(rebuilt_df), [(3, 2, "nacional")])


def test_single_row_merge_writes_one_silver_row_without_new_scratch_dir(
    spark, tmp_path, monkeypatch
):
    store = SilverStore(spark, str(tmp_path), track_changes=True)
    store.merge(feeds(spark, map(purchase, range(100)), map(item, range(100))))
    mtimes_before = get_parquet_mtimes(tmp_path / "silver")
    monkeypatch.setattr(
        "tallylake.sources.scratch.scratch_dir", Mock(side_effect=AssertionError)
    )
    HourlyMerge(store).run(
        landed_files(
            spark, [make_subsidiary_file("04-15 10:30", "moved", "04-15 10:00")]
        )
    )

    mtimes_after = get_parquet_mtimes(tmp_path / "silver")
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.ParquetFile(path).metadata.num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 1
    )
    assert_rows_equal(
        select_summary_columns(store.read()),
        [(n, 2, "moved" if n == 1 else None) for n in range(100)],
    )


def test_change_tracking_ignores_unchanged_rows_and_replayed_batches(spark, store):
    redelivered_purchase = purchase(1, arrived="02-01 10:00")
    stale_extra_info = extra(1, "internacional", arrived="01-01 10:00")
    batch = feeds(
        spark,
        [redelivered_purchase, purchase(None, purchase_partition=None)],
        extra_info=[stale_extra_info],
    )
    assert_rows_equal(
        store.changes(store.merge(batch)).select("purchase_id", "operation"),
        [(None, "insert")],
    )
    assert_rows_equal(store.changes(store.merge(batch)), [])


def test_feed_state_compaction_limits_file_count_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallylake.jobs.state._UPSERTS_PER_COMPACTION", 3)
    state_df = Snapshot(spark, str(tmp_path)).read(get_state_table(ITEM))
    expected = []
    for run_id in range(1, 10):
        snapshot = Snapshot(spark, str(tmp_path))
        events = [item(0, quantity=run_id, arrived=f"01-0{run_id} 10:00"), item(run_id)]
        upsert_feeds(snapshot, [(ITEM, create_df(spark, ITEM.schema, events))])
        snapshot.commit()
        # A DataFrame created before this commit must still be able to read all of its files.
        assert_rows_equal(
            current(state_df, ITEM).select("prod_item_id", "item_quantity"), expected
        )
        state_df = snapshot.read(get_state_table(ITEM))
        expected = [(0, run_id), *((n, 2) for n in range(1, run_id + 1))]
    assert_rows_equal(state_df.select("prod_item_id", "item_quantity"), expected)
    assert len(get_parquet_mtimes(tmp_path)) == 5


def test_gold_is_published_from_silver_store(spark, store, tmp_path):
    assert run_gold(
        spark, store.root, str(tmp_path / "gold"), REPORTING_PERIOD
    ).dates == [day("01-06")]


def test_hourly_run_merges_only_unprocessed_files(spark, store):
    hourly_merge = HourlyMerge(store)
    files = [
        make_subsidiary_file("04-15 10:30", "first", "04-15 10:00"),
        make_subsidiary_file("04-15 11:00", "second", "04-15 10:50"),
    ]
    assert hourly_merge.run(landed_files(spark, files), before=at("04-15 11:00")) == 1
    assert_rows_equal(
        select_summary_columns(store.read()), [(1, 2, "first"), (2, 2, None)]
    )

    # Add a late-arriving file whose landing time is before the previous run's cutoff.
    landed_df = landed_files(
        spark, [*files, make_subsidiary_file("04-15 09:00", "straggler", "04-15 08:00")]
    )
    assert [hourly_merge.run(landed_df), hourly_merge.run(landed_df)] == [2, 0]
    assert_rows_equal(
        select_summary_columns(store.read()), [(1, 2, "second"), (2, 2, None)]
    )
    assert_rows_equal(hourly_merge.rejects().select("file_id"), [(0,), (1,), (2,)])


def test_processed_files_are_not_reopened(spark, store, tmp_path, configure):
    folder = tmp_path / "landing" / "purchase"
    folder.mkdir(parents=True)
    hourly_merge = HourlyMerge(store)
    (folder / "long.csv").write_text("purchase_id\n" + "3\n" * 100)
    assert hourly_merge.run(read_landing_folder(spark, str(folder.parent))) == 1

    # Lower the file size limit so that reading long.csv again would fail.
    configure({"spark.sql.sources.binaryFile.maxLength": "50"})
    (folder / "short.csv").write_text("purchase_id\n4\n")
    assert hourly_merge.run(read_landing_folder(spark, str(folder.parent))) == 1
    assert_rows_equal(store.read().select("purchase_id"), [(1,), (2,), (3,), (4,)])


def test_lifecycle_store_keeps_approved_status_and_rejects_policy_mismatch(
    spark, tmp_path
):
    store = SilverStore(spark, str(tmp_path), by_lifecycle=True)
    late_start_batch = feeds(spark, [purchase(1, STARTED, None, arrived="01-15 10:00")])
    store.merge(feeds(spark, [purchase(1)]))
    store.merge(late_start_batch)
    assert_rows_equal(store.read().select("purchase_status"), [(APPROVED,)])
    with pytest.raises(ValueError, match="by_lifecycle=True"):
        SilverStore(spark, str(tmp_path)).merge(late_start_batch)


def test_interrupted_run_commits_nothing_and_can_be_retried(spark, store, monkeypatch):
    def fail_commit(*_, **__):
        raise InterruptedError

    hourly_merge = HourlyMerge(store)
    landed_df = landed_files(
        spark, [make_subsidiary_file("04-15 10:30", "moved", "04-15 10:00")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", fail_commit)
        hourly_merge.run(landed_df)
    assert_rows_equal(
        select_summary_columns(store.read()), [(1, 2, "nacional"), (2, 2, None)]
    )
    assert_rows_equal(hourly_merge.rejects(), [])
    with pytest.raises(ValueError, match="has not completed"):
        store.changes(2)

    assert hourly_merge.run(landed_df) == 1
    assert_rows_equal(select_summary_columns(store.changes(2)), [(1, 2, "moved")])
    assert hourly_merge.rejects().count() == 1


def test_item_updates_move_purchases_between_silver_and_quarantine(
    spark, tmp_path, monkeypatch
):
    store = SilverStore(spark, str(tmp_path), validate=True)
    store.merge(
        feeds(spark, [purchase(1), purchase(2)], [item(1), item(2, quantity=3)])
    )
    item_updates = feeds(
        spark,
        items=[
            item(1, quantity=0, arrived="02-01 10:00"),
            item(2, arrived="02-01 10:00"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", Mock(side_effect=InterruptedError))
        store.merge(item_updates)
    assert_rows_equal(select_summary_columns(store.read()), [(1, 2, None)])
    assert_rows_equal(
        store.quarantined().select("purchase_id", "failed_rules"), [(2, "bad_total")]
    )

    store.merge(item_updates)
    assert_rows_equal(select_summary_columns(store.read()), [(2, 2, None)])
    assert_rows_equal(
        store.quarantined().select("purchase_id", "failed_rules"),
        [(1, "bad_quantity,bad_total")],
    )
    with pytest.raises(ValueError, match="validate=True"):
        SilverStore(spark, str(tmp_path)).merge(item_updates)


def test_scheduled_gold_requires_completed_silver_run_for_same_scheduled_time(
    spark, store, tmp_path, monkeypatch
):
    hourly_merge = HourlyMerge(store)
    landed_df = landed_files(
        spark, [make_subsidiary_file("04-15 10:30", "moved", "04-15 10:00")]
    )
    gold_table = GoldFolder(spark, str(tmp_path / "gold"), CATCH_UP_SCHEMA)

    def publish():
        return run_scheduled_gold(
            spark, store.root, gold_table.path, day("01-01"), at("04-16 09:00")
        )

    hourly_merge.run(landed_df, at("04-15 09:00"))
    with pytest.raises(SilverNotReady, match="never started"):
        publish()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", Mock(side_effect=InterruptedError))
        hourly_merge.run(landed_df, at("04-16 09:00"))
    with pytest.raises(SilverNotReady, match="did not complete"):
        publish()
    assert not get_parquet_mtimes(gold_table.path)

    hourly_merge.run(landed_df, at("04-16 09:00"))
    assert [publish().dates, publish().dates] == [[day("01-06")], []]
    assert_rows_equal(
        gold_table.read(),
        [
            (day("01-06"), subsidiary, 100.0, day("04-16"))
            for subsidiary in ("moved", None)
        ],
    )


def test_landed_repair_rewrites_only_affected_dates_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    bronze = feeds(
        spark,
        [
            purchase(purchase_id, released=f"01-0{purchase_id}")
            for purchase_id in (1, 2, 3)
        ],
    )
    repair = LandedRepair(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    repair.gold.publish(gold_from_bronze(bronze, REPORTING_PERIOD))
    repair.start_from(bronze)
    unaffected_mtimes = get_parquet_mtimes(tmp_path / "gold" / "date=2026-01-03")
    header = "purchase_id,purchase_partition,release_date,purchase_status,transaction_datetime"
    date_update_file = (
        "purchase",
        "04-15 10:00",
        f"{header}\n2,202601,2026-01-09,APROVADA,2026-04-15 09:00:00",
    )
    landed_df = landed_files(
        spark,
        [date_update_file, make_subsidiary_file("04-15 10:30", "late", "04-15 10:00")],
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GoldFolder, "rewrite", Mock(side_effect=InterruptedError))
        repair.run(landed_df)
    assert repair.run(landed_df) == RepairResult(
        [day("01-01")], [day("01-02")], {"2026-01-01": 1, "2026-01-02": 1}
    )
    assert_rows_equal(
        repair.gold.read(), [(day("01-01"), "late", 100.0), (day("01-03"), None, 100.0)]
    )
    assert (
        get_parquet_mtimes(tmp_path / "gold" / "date=2026-01-03") == unaffected_mtimes
    )
    assert repair.run(landed_df) == RepairResult([], [], {})
