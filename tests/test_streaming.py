"""Test that each streaming job matches its batch equivalent across restarts and a replayed micro-batch."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake.feeds import BRONZE_FEEDS, CANCELLED, EXTRA_INFO, PURCHASE, STARTED
from tallylake.jobs.sql import SALES_WITH_LANDED_FILES, SILVER_WITH_LANDED_FILES
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans import sql
from tallylake.quality.rules import event_rules, split_by_rules, union_with_destination
from tallylake.sources.csv_feeds import read_csv, write_csv
from tallylake.sources.landing import accepted_lines, parse_lines
from tallylake.sources.sql import REJECTED_LINES
from tallylake.sources.tables import read_bronze, read_feed, read_landed_files
from tallylake.streaming.ingest import BronzeStream, DedupStream, QuarantineStream
from tallylake.streaming.job import Inbox
from tallylake.streaming.layers import GoldStream, LandingStream, SilverStream
from tallylake.streaming.monitors import (
    ExtraInfoMatchStream,
    HourlyCountStream,
    StalledPurchaseStream,
)
from tests.compare import assert_matches_sql, assert_rows_equal, get_parquet_mtimes
from tests.messy import SCHEMAS
from tests.samples import create_arrow_table, at, day, extra, create_df, item, purchase

STREAMED_TABLES = [*(feed.name for feed in BRONZE_FEEDS), "landed_file"]


class StreamHarness:
    """Writes input files to an inbox and runs a streaming job on them, restarting it for each set of files."""

    def __init__(self, job, inbox_dir):
        self.job = job
        self.folder = inbox_dir
        self.inbox = Inbox(str(inbox_dir))
        for name in STREAMED_TABLES:
            (inbox_dir / name).mkdir(parents=True)

    def deliver(self, stop_before_commit=False, **tables):
        for name, rows in tables.items():
            file_index = len(list((self.folder / name).iterdir()))
            pq.write_table(
                create_arrow_table(SCHEMAS[name], rows),
                self.folder / name / f"{file_index}.parquet",
            )
        if stop_before_commit:
            original_store = self.job.store

            def store_and_fail(batch_df, batch_id):
                original_store(batch_df, batch_id)
                raise RuntimeError("stopped for the test")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="for the test"
            ):
                patch.setattr(self.job, "store", store_and_fail)
                self.job.catch_up(self.inbox)
        self.query = self.job.start(self.inbox)
        self.query.awaitTermination()
        return self.job.read()

    def replay(self, tables):
        shuffled = {
            name: random.Random(0).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }
        for batch_index in range(3):
            self.deliver(
                stop_before_commit=batch_index == 1,
                **{name: rows[batch_index::3] for name, rows in shuffled.items()},
            )
        return self.job.read()


@pytest.fixture
def harness(spark, tmp_path):
    return lambda job_cls, *job_args: StreamHarness(
        job_cls(spark, str(tmp_path / "job"), *job_args), tmp_path / "inbox"
    )


def test_bronze_ingests_each_landed_line_exactly_once(spark, harness, messy, messy_dir):
    stream = harness(BronzeStream)
    lines_df = parse_lines(read_landed_files(spark, messy_dir))
    for feed, bronze_df in stream.replay(messy).by_feed():
        assert_rows_equal(bronze_df, accepted_lines(lines_df, feed))
    assert_matches_sql(stream.job.rejects(), REJECTED_LINES, messy_dir)


def test_silver_matches_full_rebuild(harness, messy, messy_dir):
    assert_matches_sql(harness(SilverStream).replay(messy), sql.KEYED_SILVER, messy_dir)


def test_gold_matches_full_rebuild(harness, messy, messy_dir):
    assert_matches_sql(
        harness(GoldStream, REPORTING_PERIOD).replay(messy), sql.DAILY_SALES, messy_dir
    )


def test_gold_retracts_sales_on_subsidiary_change_or_cancellation(harness):
    stream = harness(GoldStream)
    assert_rows_equal(
        stream.deliver(purchase=[purchase(1)]), [(day("01-06"), None, 1, 100.0)]
    )
    assert_rows_equal(
        stream.deliver(purchase_extra_info=[extra(1)]),
        [(day("01-06"), "nacional", 1, 100.0)],
    )
    assert_rows_equal(
        stream.deliver(purchase=[purchase(1, CANCELLED, arrived="01-09 10:00")]), []
    )


def test_gold_total_recovers_after_nan_and_extreme_amounts_are_corrected(harness):
    stream = harness(GoldStream)
    sales_df = stream.deliver(
        purchase=[
            purchase(1, total=0.1),
            purchase(2, total=math.nan),
            purchase(3, total=1e300),
        ]
    )
    assert_rows_equal(sales_df, [(day("01-06"), None, 3, math.nan)])
    corrections = [
        purchase(purchase_id, total=None, arrived="01-09 10:00")
        for purchase_id in (2, 3)
    ]
    assert_rows_equal(
        stream.deliver(purchase=corrections), [(day("01-06"), None, 3, 0.1)]
    )


@pytest.mark.parametrize(
    ("kind", "rows"), [(SilverStream, 4), (GoldStream, 3), (QuarantineStream, 2)]
)
def test_micro_batch_is_read_once(harness, kind, rows):
    stream = harness(kind)
    stream.deliver(
        purchase=[purchase(1), purchase(2)],
        product_item=[item(1)],
        purchase_extra_info=[extra(1)],
    )
    assert stream.query.lastProgress.numInputRows == rows


@pytest.mark.parametrize("kind", [SilverStream, GoldStream])
def test_replayed_batch_writes_no_files(spark, harness, kind):
    stream = harness(kind)
    stream.deliver(purchase=[purchase(1)])
    mtimes_before = get_parquet_mtimes(stream.job.folder)
    stream.job.store(create_df(spark, PURCHASE.schema, [purchase(1)]), 0)
    assert get_parquet_mtimes(stream.job.folder) == mtimes_before


def test_landed_files_propagate_to_silver_and_gold(spark, harness, messy, messy_dir):
    stream = harness(LandingStream, Period(day("01-01"), day("04-24")))
    stream.job.start_from(read_bronze(spark, messy_dir))
    assert_matches_sql(stream.replay(messy), SALES_WITH_LANDED_FILES, messy_dir)
    assert_matches_sql(stream.job.silver.read(), SILVER_WITH_LANDED_FILES, messy_dir)
    assert_matches_sql(stream.job.rejects.read(), REJECTED_LINES, messy_dir)
    assert {"", "\n1\n"} <= {
        row.csv_text for row in stream.job.unusable.read().collect()
    }


def test_csv_stream_matches_batch_read_and_tolerates_malformed_files(spark, tmp_path):
    feed_dir = tmp_path / "inbox" / EXTRA_INFO.name
    columns = EXTRA_INFO.columns
    feed_dir.mkdir(parents=True)
    (feed_dir / "crlf.csv").write_text(
        ",".join(columns) + '\r\n1,2,"x\r\ny",2026-01-05 10:00:00.5,\r\n', newline=""
    )
    (feed_dir / "reordered.csv").write_text(
        ",".join(reversed(columns)).upper() + '\n,,"a ""b""",4,3'
    )
    expected = read_csv(spark, str(feed_dir), EXTRA_INFO.schema).collect()
    # Add synthetic malformed files.
    (feed_dir / "narrow.csv").write_text("purchase_id\n5\n")
    (feed_dir / "torn.csv").write_text(
        ",".join(columns) + '\n6,6,"open,,\n7,7,whole,,\nx,8,,,\n'
    )

    job = DedupStream(spark, str(tmp_path / "job"), EXTRA_INFO)
    inbox = Inbox(str(feed_dir.parent), "csv")
    job.catch_up(inbox)
    assert sorted(row.subsidiary for row in expected) == ['a "b"', "x\r\ny"]
    assert_rows_equal(job.read(), [*expected, (7, 7, "whole", None, None)])
    rejected = [
        (row.path.rpartition("/")[2], row.reason)
        for row in inbox.set_aside(spark, EXTRA_INFO).collect()
    ]
    assert_rows_equal(
        rejected,
        [("narrow.csv", "shape"), ("torn.csv", "shape"), ("torn.csv", "value")],
    )


def test_dedup_stream_emits_each_distinct_event_once(spark, harness, messy, messy_dir):
    assert_rows_equal(
        harness(DedupStream).replay(messy),
        read_feed(spark, messy_dir, PURCHASE).distinct(),
    )


def test_each_event_is_either_accepted_or_quarantined(spark, harness, messy, messy_dir):
    expected_df = union_with_destination(
        *split_by_rules(read_feed(spark, messy_dir, PURCHASE), event_rules())
    )
    assert_rows_equal(harness(QuarantineStream).replay(messy), expected_df)


def test_hourly_counts_include_late_rows(harness, messy):
    hourly_counts = Counter(
        (
            feed.name,
            row["transaction_datetime"].replace(minute=0, second=0, microsecond=0),
        )
        for feed in BRONZE_FEEDS
        for row in messy[feed.name]
        if row["transaction_datetime"]
    )
    assert_rows_equal(
        harness(HourlyCountStream).replay(messy),
        [(*key, count) for key, count in hourly_counts.items()],
    )


def test_match_state_is_updated_by_either_feed(harness):
    stream = harness(ExtraInfoMatchStream)
    matches_df = stream.deliver(
        purchase=[purchase(1), purchase(None), purchase(3, arrived=None)],
        purchase_extra_info=[extra(2, arrived="01-05 11:01")],
    )
    assert_rows_equal(
        matches_df.select("purchase_id", "match_state"),
        [(1, "purchase_only"), (2, "extra_info_only")],
    )
    matches_df = stream.deliver(
        stop_before_commit=True,
        purchase=[purchase(2), purchase(2, arrived="01-05 11:00")],
        purchase_extra_info=[extra(1, arrived="01-05 11:00")],
    )
    assert_rows_equal(
        matches_df.drop("purchase_partition"),
        [
            (1, at("01-05 10:00"), at("01-05 11:00"), "in_time"),
            (2, at("01-05 10:00"), at("01-05 11:01"), "late"),
        ],
    )


def test_stalled_purchases_are_flagged_by_event_time_and_cleared_when_resolved(harness):
    stream = harness(StalledPurchaseStream)

    def deliver_and_get_stalled(*events, **options):
        return stream.deliver(purchase=events, **options).select(
            "purchase_id", "last_seen_at"
        )

    def create_heartbeat(event_time):
        return purchase(9, arrived=event_time, purchase_partition=202602)

    started_at = at("01-05 10:00")
    assert_rows_equal(
        deliver_and_get_stalled(
            purchase(1, STARTED),
            purchase(2, STARTED),
            purchase(3),
            create_heartbeat("01-10 10:00"),
        ),
        [],
    )
    assert_rows_equal(
        deliver_and_get_stalled(purchase(None, arrived="03-01 00:00")), []
    )
    assert_rows_equal(
        deliver_and_get_stalled(
            create_heartbeat("01-10 10:01"), stop_before_commit=True
        ),
        [(1, started_at), (2, started_at)],
    )
    updates = (
        purchase(1, CANCELLED, arrived="01-01 00:00"),
        purchase(2, None, arrived="01-06 10:00"),
        purchase(3, STARTED),
    )
    assert_rows_equal(deliver_and_get_stalled(*updates), [(2, at("01-06 10:00"))])


def test_running_stream_ingests_csv_files_and_preserves_session_config(spark, tmp_path):
    events_df = create_df(
        spark, PURCHASE.schema, [purchase(1, 'two\n"lines"'), purchase(2), purchase(2)]
    )
    write_csv(events_df, str(tmp_path / "inbox" / "purchase"))
    original_conf = spark.conf.getAll
    job = DedupStream(spark, str(tmp_path / "job"))
    query = job.start(
        Inbox(str(tmp_path / "inbox"), "csv", files_per_batch=2),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_rows_equal(job.read(), events_df.distinct())
    assert spark.conf.getAll == original_conf
