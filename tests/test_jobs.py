"""Tests for batch job outputs, input validation and failure recovery."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tallylake.feeds import CANCELLED, EXTRA_INFO, ITEM, PURCHASE
from tallylake.jobs.bronze import (
    append_landed_files,
    compact_feed,
    load_landed_files,
    read_appended_feed,
    read_compacted_feed,
)
from tallylake.jobs.gold import (
    CATCH_UP_SCHEMA,
    import_gold,
    update_gmv_journal,
    catch_up_gold,
    run_gold,
    run_validated_gold,
)
from tallylake.jobs.medallion import run_medallion
from tallylake.jobs.repair import backfill_dates, repair_stale_dates
from tallylake.jobs.silver import (
    SilverNotReady,
    read_silver,
    run_silver,
    store_silver,
    store_validated_silver,
)
from tallylake.jobs.sql import GOLD_AS_FIRST_PUBLISHED
from tallylake.monitoring.timeliness import find_overdue_dates
from tallylake.periods import REPORTING_PERIOD, Period, to_utc
from tallylake.plans import sql
from tallylake.plans.gold import gold_from_bronze
from tallylake.plans.silver import build_silver
from tallylake.sources.csv_feeds import export_bronze
from tallylake.sources.gold_partitions import (
    GOLD_SCHEMA,
    GoldFolder,
    PublishResult,
    RewriteResult,
)
from tallylake.sources.tables import read_bronze, replace_parquet
from tests.compare import assert_matches_sql, assert_rows_equal, get_parquet_mtimes
from tests.samples import at, day, extra, feeds, create_df, item, landed_files, purchase

START, CLOCK = day("01-01"), at("04-02 01:30")


@pytest.fixture
def lake(tmp_path):
    return SimpleNamespace(
        **{
            name: str(tmp_path / name)
            for name in ("bronze", "silver", "quarantine", "gold")
        }
    )


def test_daily_run_builds_all_layers_and_is_idempotent(spark, lake, small_dir):
    bronze = read_bronze(spark, small_dir)
    gold = GoldFolder(spark, lake.gold)
    export_bronze(bronze, lake.bronze)
    counts = run_medallion(spark, lake.bronze, lake.silver, lake.gold, START, CLOCK)
    silver = read_silver(spark, lake.silver)
    assert_matches_sql(silver, sql.SILVER, small_dir)
    assert_matches_sql(gold.read(), sql.DAILY_GMV, small_dir)
    assert list(counts.values()) == [
        df.count() for df in (*bronze, silver, gold.read())
    ]

    mtimes_before = get_parquet_mtimes(lake.gold)
    assert (
        run_medallion(spark, lake.bronze, lake.silver, lake.gold, START, CLOCK)
        == counts
    )
    assert get_parquet_mtimes(lake.gold) == mtimes_before


@pytest.mark.parametrize(
    ("feed", "column", "text"),
    [
        (EXTRA_INFO, "transaction_date", "never"),
        (PURCHASE, "release_date", "2026-03"),
        (PURCHASE, "release_date", "2026-01-06 junk"),
        (PURCHASE, "purchase_total_value", "12d"),
    ],
)
def test_malformed_feed_preserves_silver_and_publishes_no_gold(
    spark, lake, tmp_path, feed, column, text
):
    export_bronze(feeds(spark, [purchase(1)], [item(1)], [extra(1)]), lake.bronze)
    run_silver(spark, lake.bronze, lake.silver)
    # Inject a synthetic malformed record.
    line = ",".join(text if name == column else "" for name in feed.columns)
    (tmp_path / "bronze" / feed.name / "bad.csv").write_text(
        f"{','.join(feed.columns)}\n{line}\n"
    )
    with pytest.raises(SparkRuntimeException, match=f"unreadable {column}: {text}"):
        run_medallion(spark, lake.bronze, lake.silver, lake.gold, START, CLOCK)
    assert read_silver(spark, lake.silver).count() == 1
    assert not get_parquet_mtimes(lake.gold)


def test_silver_accepts_single_file_and_empty_feeds_but_fails_on_missing_feed(
    spark, lake, tmp_path
):
    (tmp_path / "purchase.csv").write_text(
        ",".join(PURCHASE.columns) + "\n1" + "," * 11
    )
    (tmp_path / "product_item.csv").write_text(",".join(ITEM.columns))
    with pytest.raises(FileNotFoundError, match=EXTRA_INFO.name):
        run_silver(spark, str(tmp_path), lake.silver)
    (tmp_path / "purchase_extra_info.csv").write_text(",".join(EXTRA_INFO.columns))
    assert list(run_silver(spark, str(tmp_path), lake.silver).values()) == [1, 0, 0, 1]


def test_gold_requires_complete_and_fresh_silver(spark, lake, tmp_path):
    with pytest.raises(SilverNotReady):
        run_gold(spark, lake.silver, lake.gold, REPORTING_PERIOD)
    store_validated_silver(feeds(spark, [purchase(1)]), lake.silver, lake.quarantine)
    with pytest.raises(SilverNotReady, match="since"):
        run_gold(spark, lake.silver, lake.gold, REPORTING_PERIOD, silver_since=to_utc())
    (tmp_path / "silver" / "_SUCCESS").unlink()
    with pytest.raises(SilverNotReady):
        run_validated_gold(
            spark, lake.silver, lake.quarantine, lake.gold, REPORTING_PERIOD
        )


@pytest.mark.parametrize("stopped_at", ["quarantine", "silver"])
def test_gold_fails_after_interrupted_validated_silver_rerun(
    spark, lake, monkeypatch, stopped_at
):
    def write_or_raise(df, path, *partitioning):
        if path == getattr(lake, stopped_at):
            raise InterruptedError
        return replace_parquet(df, path, *partitioning)

    store_validated_silver(feeds(spark, [purchase(1)]), lake.silver, lake.quarantine)
    invalid_bronze = feeds(spark, [purchase(1, buyer_id=None)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallylake.jobs.silver.replace_parquet", write_or_raise)
        store_validated_silver(invalid_bronze, lake.silver, lake.quarantine)
    with pytest.raises(SilverNotReady):
        run_validated_gold(
            spark, lake.silver, lake.quarantine, lake.gold, REPORTING_PERIOD
        )
    with pytest.raises(SilverNotReady, match="did not complete"):
        run_gold(spark, lake.silver, lake.gold, REPORTING_PERIOD)

    store_validated_silver(invalid_bronze, lake.silver, lake.quarantine)
    run_validated_gold(spark, lake.silver, lake.quarantine, lake.gold, REPORTING_PERIOD)
    assert_rows_equal(
        spark.read.parquet(lake.gold).select("gmv", "held_value"), [(0.0, 100.0)]
    )


def test_gmv_journal_appends_each_date_once(spark, lake):
    bronze = feeds(spark, [purchase(1), purchase(1, total=1.0, arrived="01-09 10:00")])
    assert update_gmv_journal(
        bronze, lake.gold, Period(START, day("01-07")), START
    ).dates == [day("01-06")]
    mtimes_before = get_parquet_mtimes(lake.gold)
    reruns = [
        update_gmv_journal(bronze, lake.gold, Period(START, day("01-09")), START)
        for _ in range(2)
    ]
    assert reruns == [PublishResult([day("01-09")], 2), PublishResult([], 2)]
    assert mtimes_before.items() < get_parquet_mtimes(lake.gold).items()


def test_gold_rebuilds_partition_cleared_for_reprocessing(spark, lake):
    store_silver(
        feeds(spark, [purchase(1), purchase(2, released="01-07")]), lake.silver
    )
    run_gold(spark, lake.silver, lake.gold, REPORTING_PERIOD)
    for path in get_parquet_mtimes(f"{lake.gold}/date=2026-01-07"):
        path.unlink()
    gold = GoldFolder(spark, lake.gold)
    assert_rows_equal(
        find_overdue_dates(gold.read(), day("01-06"), at("01-09 14:00")),
        [(day("01-07"),)],
    )

    store_silver(
        feeds(
            spark, [purchase(1, total=1.0), purchase(2, released="01-07", total=2.0)]
        ),
        lake.silver,
    )
    assert run_gold(spark, lake.silver, lake.gold, REPORTING_PERIOD) == PublishResult(
        [day("01-07")], 2
    )
    assert_rows_equal(
        gold.read(), [(day("01-06"), None, 100.0), (day("01-07"), None, 2.0)]
    )


def test_invalid_latest_version_is_quarantined_until_corrected(spark, lake):
    versions = [
        purchase(1),
        purchase(1, "?", total=7.0, arrived="01-06 10:00", buyer_id=None),
    ]
    counts = store_validated_silver(
        feeds(spark, versions, [item(1)]), lake.silver, lake.quarantine
    )
    assert counts == {"purchase_clean": 0, "quarantine": 1}
    assert (
        spark.read.parquet(lake.quarantine).first().failed_rules
        == "null_buyer,bad_status,bad_total"
    )

    corrected_bronze = feeds(
        spark, [*versions, purchase(1, arrived="01-07 10:00")], [item(1)]
    )
    assert store_validated_silver(corrected_bronze, lake.silver, lake.quarantine) == {
        "purchase_clean": 1,
        "quarantine": 0,
    }
    assert spark.read.parquet(lake.quarantine).isEmpty()


def test_catch_up_resumes_after_last_published_date(spark, lake, messy_dir):
    bronze = read_bronze(spark, messy_dir)
    catch_up_gold(bronze, lake.gold, Period(day("01-02"), day("02-27")), START)
    mtimes_before = get_parquet_mtimes(lake.gold)
    catch_up_gold(bronze, lake.gold, Period(day("02-25"), day("04-01")), START)
    assert (
        mtimes_before and mtimes_before.items() < get_parquet_mtimes(lake.gold).items()
    )
    assert_matches_sql(
        GoldFolder(spark, lake.gold, CATCH_UP_SCHEMA).read(),
        GOLD_AS_FIRST_PUBLISHED,
        messy_dir,
    )


def test_import_gold_preserves_rows_from_different_layout(spark, lake, tmp_path):
    rows = [(day("01-06"), "nacional", 5.0)]
    create_df(spark, GOLD_SCHEMA, rows).write.parquet(
        str(tmp_path / "old" / "2026-01-06")
    )
    assert import_gold(spark, str(tmp_path / "old"), lake.gold) == PublishResult(
        [day("01-06")], 1
    )
    assert_rows_equal(GoldFolder(spark, lake.gold).read(), rows)


REPAIRED_ROWS = [(day("01-06"), None, 100.0), (day("01-07"), None, 7.0)]


@pytest.fixture
def outdated(spark, lake):
    """Publish three gold dates and return silver data with one date corrected, one emptied and one added."""
    initial_rows = [purchase(n, released=f"01-0{n}") for n in (6, 7, 8)]
    GoldFolder(spark, lake.gold).publish(
        gold_from_bronze(feeds(spark, initial_rows), REPORTING_PERIOD)
    )
    late_updates = [
        purchase(7, released="01-07", total=7.0, arrived="02-01 10:00"),
        purchase(8, CANCELLED, arrived="02-01 10:00"),
    ]
    return build_silver(
        feeds(spark, [*initial_rows, *late_updates, purchase(9, released="01-09")])
    )


def test_repair_rewrites_only_stale_partitions_and_is_idempotent(spark, lake, outdated):
    unaffected_mtimes = get_parquet_mtimes(f"{lake.gold}/date=2026-01-06")
    assert repair_stale_dates(outdated, lake.gold, REPORTING_PERIOD) == RewriteResult(
        [day("01-07")], [day("01-08")]
    )
    assert_rows_equal(GoldFolder(spark, lake.gold).read(), REPAIRED_ROWS)
    assert get_parquet_mtimes(f"{lake.gold}/date=2026-01-06") == unaffected_mtimes
    assert repair_stale_dates(outdated, lake.gold, REPORTING_PERIOD) == RewriteResult(
        [], []
    )


def test_repair_recovers_from_interrupted_partition_rewrite(
    spark, lake, outdated, monkeypatch
):
    def delete_files_and_raise(*_):
        for path in get_parquet_mtimes(f"{lake.gold}/date=2026-01-07"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GoldFolder, "rewrite", delete_files_and_raise)
        repair_stale_dates(outdated, lake.gold, REPORTING_PERIOD)
    repair_stale_dates(outdated, lake.gold, REPORTING_PERIOD)
    assert_rows_equal(GoldFolder(spark, lake.gold).read(), REPAIRED_ROWS)


def test_backfill_rewrites_only_requested_dates(spark, lake, outdated):
    assert backfill_dates(outdated, lake.gold, []) == RewriteResult([], [])
    assert backfill_dates(
        outdated, lake.gold, [day("01-08"), day("01-09")]
    ) == RewriteResult([day("01-09")], [day("01-08")])
    assert_rows_equal(
        GoldFolder(spark, lake.gold).read(),
        [(day(date), None, 100.0) for date in ("01-06", "01-07", "01-09")],
    )


def test_load_overwrites_tables_and_returns_row_counts(spark, lake):
    for text, expected_counts in [
        ("purchase_id\n1\n2\nx", [2, 0, 0, 1]),
        ("purchase_id\n3", [1, 0, 0, 0]),
    ]:
        counts = load_landed_files(
            landed_files(spark, [("purchase", "04-15 10:00", text)]),
            lake.bronze,
            "loaded_",
        )
        assert (
            list(counts.values())
            == expected_counts
            == [spark.table(f"loaded_{name}").count() for name in counts]
        )


def test_append_preserves_existing_files(spark, lake):
    create_df(spark, PURCHASE.schema, [purchase(1)]).write.parquet(lake.bronze)
    mtimes_before = get_parquet_mtimes(lake.bronze)
    files = [
        (feed.name, "04-15 10:00", "buyer_id,purchase_id\n5,1\n5,1")
        for feed in (PURCHASE, EXTRA_INFO)
    ]
    append_landed_files(landed_files(spark, files), PURCHASE, lake.bronze)
    assert mtimes_before.items() < get_parquet_mtimes(lake.bronze).items()
    stored_df = read_appended_feed(spark, PURCHASE, lake.bronze)
    assert_rows_equal(
        stored_df.select("buyer_id", "file_id"), [(1, None), (5, 0), (5, 0)]
    )


def test_compaction_preserves_all_versions(spark, lake, messy_dir):
    bronze = read_bronze(spark, messy_dir)
    assert (
        compact_feed(bronze.purchases, PURCHASE, lake.bronze) < bronze.purchases.count()
    )
    assert get_parquet_mtimes(f"{lake.bronze}/purchase_partition=202602")
    compacted_bronze = bronze._replace(
        purchases=read_compacted_feed(spark, PURCHASE, lake.bronze)
    )
    assert_rows_equal(build_silver(compacted_bronze), build_silver(bronze))
