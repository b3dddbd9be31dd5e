"""Tests for monitor threshold boundaries, using hand-calculated expected values."""

import pytest

from tallylake.feeds import CANCELLED, PURCHASE
from tallylake.monitoring import revenue, timeliness, volume
from tallylake.periods import Period
from tallylake.sources.gold_partitions import GOLD_SCHEMA
from tests.compare import assert_rows_equal
from tests.samples import at, day, extra, feeds, create_df, item, purchase


@pytest.mark.parametrize(("max_drop", "alert_at_half"), [(0.5, False), (0.4, True)])
def test_outage_triggers_alert_without_lowering_baseline(
    spark, max_drop, alert_at_half
):
    rows = [purchase(1, arrived="01-05 10:00")] * 4 + [
        purchase(1, arrived="01-19 10:00")
    ] * 2
    report_df = volume.compare_volume_to_weekday_average(
        feeds(spark, rows), Period(day("01-12"), day("01-19")), max_drop
    )
    assert report_df.count() == 3 * 8
    assert_rows_equal(
        report_df.where("baseline IS NOT NULL OR alert"),
        [
            ("purchase", day("01-12"), 0, 4.0, True),
            ("purchase", day("01-19"), 2, 4.0, alert_at_half),
        ],
    )


@pytest.mark.parametrize(("purchases", "alert"), [(10, False), (9, True)])
def test_join_coverage_alerts_above_ten_percent_missing_items(spark, purchases, alert):
    purchase_ids = range(purchases)
    bronze = feeds(
        spark,
        map(purchase, purchase_ids),
        map(item, purchase_ids[1:]),
        [extra(n, None) for n in purchase_ids],
    )
    assert_rows_equal(
        volume.join_coverage(bronze), [(day("01-05"), purchases, 1, 0, alert)]
    )


def test_delivery_gap_is_reported_when_expected_interval_is_exceeded(spark):
    arrival_times = [
        "01-05 10:01",
        "01-05 10:59",
        "01-05 11:59",
        "01-05 12:59:01",
        "01-07 12:59:01",
        None,
    ]
    assert_rows_equal(
        timeliness.find_delivery_gaps(
            feeds(spark, items=[item(1, arrived=ts) for ts in arrival_times])
        ).drop("feed"),
        [
            (at(arrival_times[2]), at(arrival_times[3]), 60),
            (at(arrival_times[3]), at(arrival_times[4]), 2 * 24 * 60),
        ],
    )


def test_freshness_uses_next_morning_run_as_cutoff(spark):
    rows = [
        purchase(1, released="01-06", arrived="01-07 08:59"),
        purchase(1, CANCELLED, arrived="03-01 10:00"),
        purchase(2, released="01-07", arrived="01-08 09:00"),
    ]
    assert_rows_equal(
        timeliness.freshness(
            create_df(spark, PURCHASE.schema, rows), Period(day("01-06"), day("01-08"))
        ),
        [
            (day("01-06"), 1, 0, "on_time"),
            (day("01-07"), 0, 1, "late"),
            (day("01-08"), 0, 0, "missing"),
        ],
    )


def test_moving_averages_use_calendar_day_windows_and_skip_missing_days(spark):
    gmv_by_date = {"01-01": 100.0, "01-07": None, "01-08": 150.0, "01-16": 62.0}
    gold = create_df(
        spark,
        GOLD_SCHEMA,
        [(day(date), None, gmv) for date, gmv in gmv_by_date.items()],
    )
    assert_rows_equal(
        revenue.compare_gmv_to_moving_averages(gold).drop("date", "subsidiary"),
        [
            (100.0, None, None, False),
            (None, 100.0, 100.0, False),
            (150.0, 100.0, 100.0, False),
            (62.0, None, 125.0, True),
        ],
    )


def test_biggest_movers_include_inactive_producers_and_exclude_unchanged(spark):
    sales = [
        (1, "01-01", 10.0),
        (2, "01-01", 5.0),
        (2, "01-08", 5.0),
        (None, "01-08", 10.0),
        (3, "01-08", 1.0),
    ]
    rows = [
        purchase(0, released=date, total=total, producer_id=producer_id)
        for producer_id, date, total in sales
    ]
    movers_df = revenue.biggest_movers(
        create_df(spark, PURCHASE.schema, rows),
        Period(day("01-01"), day("01-08")),
        top=2,
    )
    assert_rows_equal(
        movers_df, [(day("01-08"), 1, 1, 0.0, 10.0), (day("01-08"), 2, None, 10.0, 0.0)]
    )
