"""Report tests against hand-calculated results. Each case covers a null, a tie and a boundary value."""

import pytest

from tallylake.analytics import queries as analytics
from tallylake.feeds import APPROVED, CANCELLED, COST, REFUNDED, STARTED
from tallylake.jobs import queries as jobs
from tallylake.monitoring import queries as monitoring
from tallylake.quality import queries as quality
from tests.compare import assert_rows_equal, collect_rows
from tests.messy import write_data_folder
from tests.samples import at, day, extra, item, purchase

FIRST, LAST = day("01-01"), day("03-31")


def cost(purchase_id, vat, instalments, arrived="01-05 10:00"):
    return purchase_id, 202601, vat, instalments, None, at(arrived), None


@pytest.fixture
def quarter(tmp_path):
    """Purchase 1 has two versions with the same timestamp, 3 is mostly null, and 5 is released a day after the quarter."""
    purchases = [
        purchase(1, released="01-01", total=100.0),
        purchase(1, released="01-01", total=90.0),
        purchase(2, REFUNDED, released="01-01", total=40.0, buyer_id=2),
        purchase(3, released="01-31", total=None, buyer_id=None, producer_id=None),
        purchase(4, released="03-31", total=100.004),
        purchase(5, released="04-01", total=7.0, buyer_id=2),
        purchase(6, CANCELLED, released="01-01"),
        purchase(7, released="01-31", total=100.01),
    ]
    tables = {
        "purchase": purchases,
        "product_item": [item(1), item(2, quantity=0), item(4), item(7)],
        "purchase_extra_info": [
            extra(1),
            extra(1, "internacional"),
            extra(2),
            extra(4),
            extra(7),
        ],
        COST.name: [
            cost(1, 99.0, 99.0, "01-04 10:00"),
            cost(1, 5.0, 1.0),
            cost(1, 4.0, 8.0),
            cost(2, None, 2.0),
        ],
    }
    return write_data_folder(tmp_path, tables)


def test_net_revenue(spark, quarter):
    assert_rows_equal(
        analytics.net_revenue(spark, quarter),
        [
            (FIRST, "nacional", 140.0, 40.0, 5.0, 3.0, 92.0),
            (day("01-31"), None, 0.0, 0.0, 0.0, 0.0, 0.0),
            (day("01-31"), "nacional", 100.01, 0.0, 0.0, 0.0, 100.01),
            (LAST, "nacional", 100.0, 0.0, 0.0, 0.0, 100.0),
        ],
    )


def test_producer_ledger(spark, quarter):
    assert_rows_equal(
        analytics.producer_ledger(spark, quarter),
        [
            (1, 1, 1, 202601, FIRST, 100.0, 100.0),
            (1, 2, 2, 202601, FIRST, 40.0, 140.0),
            (1, 3, 7, 202601, day("01-31"), 100.01, 240.01),
            (1, 4, 4, 202601, LAST, 100.004, 340.01),
            (None, 1, 3, 202601, day("01-31"), None, 0.0),
        ],
    )


def test_buyer_cohorts(spark, quarter):
    expected = [
        (202601, 202601, 2, 3, 240.01),
        (202601, 202603, 1, 1, 100.004),
        (202601, 202604, 1, 1, 7.0),
    ]
    assert_rows_equal(analytics.buyer_cohorts(spark, quarter), expected)


def test_month_to_date_report(spark, quarter):
    assert collect_rows(jobs.gold_table(spark, quarter)) == [
        (FIRST, "nacional", 140.0, 140.0, 1),
        (day("01-31"), "nacional", 100.01, pytest.approx(240.01), 2),
        (day("01-31"), None, None, None, 3),
        (LAST, "nacional", pytest.approx(100.004), pytest.approx(100.004), 4),
    ]


def test_validated_gold(spark, quarter):
    assert_rows_equal(
        jobs.validated_gold_job(spark, quarter),
        [
            (FIRST, "nacional", 100.0, 40.0, 1),
            (day("01-31"), None, 0.0, 0.0, 1),
            (day("01-31"), "nacional", 0.0, 100.01, 1),
            (LAST, "nacional", 100.004, 0.0, 0),
        ],
    )


def test_top_products(spark, tmp_path):
    purchases = [
        purchase(i, total={11: 101.0, 12: None}.get(i, 100.0)) for i in range(1, 14)
    ]
    items = [item(i, product_id=i if i < 13 else None) for i in range(1, 14)]
    data_dir = write_data_folder(
        tmp_path,
        {
            "purchase": purchases,
            "product_item": items,
            "purchase_extra_info": [extra(12)],
        },
    )
    tied_rows = [(202601, None, i + 1, i, 1, 100.0) for i in range(1, 10)]
    expected = [
        (202601, None, 1, 11, 1, 101.0),
        *tied_rows,
        (202601, "nacional", 1, 12, 1, 0.0),
    ]
    assert_rows_equal(analytics.top_products(spark, data_dir), expected)


def test_gmv_rule_comparison(spark, tmp_path):
    purchases = [
        purchase(1, released="03-31", total=1.0),
        purchase(1, STARTED, None, arrived="01-09 10:00"),
        purchase(2, REFUNDED, released="03-31", total=20.0),
        purchase(3, released="03-31", total=4000.0),
        purchase(3, released="03-31", total=300.0, purchase_partition=202602),
        purchase(4, released="04-01"),
        purchase(None, released="01-01", total=None),
    ]
    result_df = analytics.gmv_rule_comparison(
        spark, write_data_folder(tmp_path, {"purchase": purchases})
    )
    assert_rows_equal(
        result_df, [(FIRST, 0.0, 0.0, 0.0, 0.0), (LAST, 4320.0, 4300.0, 4321.0, 320.0)]
    )


@pytest.fixture
def histories(tmp_path):
    """Purchase 2's two events share a timestamp; purchase 3 has no order date and one event with a null timestamp."""
    purchases = [
        *[purchase(1, STARTED, None, arrived="01-05 23:59")] * 2,
        purchase(1, arrived="01-06 00:00", total=0.0),
        purchase(1, REFUNDED, arrived="01-07 00:00", buyer_id=None, total=None),
        purchase(2, STARTED, None),
        purchase(2, APPROVED),
        purchase(3, None, None, order_date=None, producer_id=None),
        purchase(3, None, None, order_date=None, arrived="01-05 10:30"),
        purchase(3, "cancelada", None, order_date=None, arrived=None),
        purchase(4, CANCELLED, None),
    ]
    tables = {
        "purchase": purchases,
        "product_item": [item(1, quantity) for quantity in (None, 0, 0, 1)],
        "purchase_extra_info": [extra(1), extra(2, "nacional ")],
    }
    return write_data_folder(tmp_path, tables)


def test_status_funnel(spark, histories):
    expected = [
        (day("01-05"), 3, 2, 1, 1, 0, 2 / 3, 0.5),
        (None, 1, 0, 0, 0, 1, 0.0, None),
    ]
    assert_rows_equal(analytics.status_funnel(spark, histories), expected)


def test_status_transitions(spark, histories):
    assert_rows_equal(
        analytics.status_transitions(spark, histories),
        [
            (STARTED, APPROVED, 2, 0.5, 1.0),
            (APPROVED, REFUNDED, 1, 1440.0, 1440.0),
            ("other", "other", 1, 30.0, 30.0),
        ],
    )


def test_arrival_lag(spark, histories):
    assert_rows_equal(
        monitoring.arrival_lag(spark, histories),
        [(-1, 1, 1 / 7), (0, 5, 6 / 7), (1, 1, 1.0)],
    )


def test_required_fields(spark, histories):
    assert_rows_equal(
        quality.check_required(spark, histories),
        [
            (day("01-05"), 7, 0, 1, 0, 1),
            (day("01-06"), 1, 0, 0, 0, 0),
            (day("01-07"), 1, 1, 0, 1, 1),
            (None, 1, 0, 0, 0, 0),
        ],
    )


def test_domain_violations(spark, histories):
    event_time = at("01-05 10:00")
    assert_rows_equal(
        quality.check_domain(spark, histories),
        [
            ("purchase_status", None, 2, event_time, at("01-05 10:30")),
            ("purchase_status", "cancelada", 1, None, None),
            ("item_quantity", "0", 2, event_time, event_time),
            ("subsidiary", "nacional ", 1, event_time, event_time),
        ],
    )


def test_gmv_journal_records_changes_by_posting_date(spark, tmp_path):
    purchases = [
        purchase(1),
        purchase(1, total=120.0, arrived="02-04 23:59"),
        purchase(1, CANCELLED, arrived="04-14 00:00"),
        purchase(2, released="01-01", total=None, arrived=None),
        purchase(2, released="01-01", total=None, arrived="03-01 00:00"),
        purchase(3, arrived="04-15 00:00"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        {
            "purchase": purchases,
            "purchase_extra_info": [extra(1, arrived="02-05 00:00")],
        },
    )
    release_date = day("01-06")
    assert_rows_equal(
        jobs.gmv_journal(spark, data_dir),
        [
            (FIRST, FIRST, None, 1, 0.0),
            (release_date, release_date, None, 1, 100.0),
            (day("02-04"), release_date, None, 0, 20.0),
            (day("02-05"), release_date, None, -1, -120.0),
            (day("02-05"), release_date, "nacional", 1, 120.0),
            (day("04-14"), release_date, "nacional", -1, -120.0),
        ],
    )
