"""Tests for column expressions and business date helpers."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallylake.functions import money, time
from tallylake.functions.draws import DeterministicRandom
from tallylake.periods import Period, latest_due_date, yesterday
from tests.compare import collect_rows
from tests.samples import at, day, create_df


@pytest.mark.parametrize(
    ("now", "expected"), [("04-02 02:59", "03-31"), ("04-02 03:00", "04-01")]
)
def test_yesterday_rolls_over_at_midnight_in_business_timezone(spark, now, expected):
    assert yesterday(at(now)) == day(expected)
    assert spark.range(1).select(
        time.previous_local_day(time.timestamp_ntz_literal(at(now)))
    ).first()[0] == day(expected)


def test_date_is_due_at_local_noon_the_next_day():
    assert latest_due_date(at("04-02 14:59")) == day("03-31")
    assert latest_due_date(at("04-02 15:00")) == day("04-01")


def test_period_has_inclusive_bounds_and_can_be_empty(spark):
    assert collect_rows(Period(day("02-28"), day("03-01")).calendar(spark)) == [
        (day("02-28"),),
        (day("03-01"),),
    ]
    assert Period(day("03-01"), day("02-20")).calendar(spark).isEmpty()


def test_time_arithmetic_handles_session_timezone_dst_gap(spark):
    dst_gap_timestamp = time.timestamp_ntz_literal(at("03-08 02:30:30"))
    df = spark.range(1).select(
        time.hour_start(dst_gap_timestamp),
        time.add_minutes(F.lit(day("03-08")), 150),
        time.interval_to_minutes(
            dst_gap_timestamp - time.timestamp_ntz_literal(at("03-08 01:00"))
        ),
        time.minutes_since_midnight(F.lit(day("03-09")), dst_gap_timestamp),
        time.timestamp_ntz_literal(
            datetime(2026, 3, 7, 23, 30, tzinfo=timezone(timedelta(hours=-3)))
        ),
    )
    assert tuple(df.first()) == (
        at("03-08 02:00"),
        at("03-08 02:30"),
        90.5,
        150 - 1440,
        at("03-08 02:30"),
    )


def sum_amounts(spark, amounts):
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    return df.coalesce(1).agg(money.total("amount")).first()[0]


def test_total_is_exact_regardless_of_row_order(spark):
    amounts = [1e12, *[0.1] * 1000, -1e12]
    assert sum_amounts(spark, amounts) == sum_amounts(spark, sorted(amounts)) == 100.0


def test_total_preserves_fractional_cents_and_special_values(spark):
    assert sum_amounts(spark, [0.001, 0.0025, None]) == pytest.approx(0.0035, abs=1e-12)
    assert sum_amounts(spark, [None]) is None
    assert sum_amounts(spark, [1.0, math.inf]) == math.inf
    assert math.isnan(sum_amounts(spark, [1.0, math.nan]))


def test_random_integers_cover_range_and_depend_on_seed_and_name(spark):
    samples_df = spark.range(2000).select(
        DeterministicRandom(1, ["id"]).integer("a", -1, 4),
        DeterministicRandom(2, ["id"]).integer("a", -1, 4),
        DeterministicRandom(1, ["id"]).integer("b", -1, 4),
    )
    triples = set(collect_rows(samples_df.toDF("a", "b", "c")))
    assert {triple[0] for triple in triples} == set(range(-1, 5))
    assert len(triples) > 0.95 * 6**3


def test_zero_weight_label_is_never_sampled(spark):
    label = DeterministicRandom(1, ["id"]).weighted(
        "label", {"never": 0, "often": 0.7, "seldom": 0.1, "nor this": 0}
    )
    assert set(collect_rows(spark.range(500).select(label))) == {
        ("often",),
        ("seldom",),
    }


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weights"):
        DeterministicRandom(1, ["id"]).weighted("label", weights)
