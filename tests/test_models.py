"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, CANCELLED, PURCHASE, STARTED, SUBSIDIARIES
from tallylake.functions.purchases import arrived_before
from tallylake.models import queries
from tallylake.models.anomalies import build_valid_histories, rank_anomalies
from tallylake.models.gmv import forecast, nowcast
from tallylake.models.outcomes import build_checkouts, predict_outcome
from tallylake.models.pending import estimate_pending, total_pending
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans import sql
from tallylake.plans.silver import bronze_as_of
from tallylake.quality.queries import version_conflicts
from tallylake.sources.gold_partitions import GOLD_SCHEMA
from tallylake.sources.tables import read_bronze, read_feed
from tests.compare import assert_rows_equal, connect_duckdb
from tests.samples import at, day, extra, feeds, create_df, item, purchase

TRAINING_PERIOD = Period(day("01-01"), day("03-17"))
SCORING_START_DATE = day("03-01")


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_forecast_outperforms_daily_mean_baseline(spark, large_dir):
    gmv = {
        row[:2]: row[2] or 0.0
        for row in connect_duckdb(large_dir).sql(sql.DAILY_GMV).fetchall()
    }
    train_dates = TRAINING_PERIOD.days()
    means = {
        name: sum(gmv.get((date, name), 0.0) for date in train_dates) / len(train_dates)
        for name in SUBSIDIARIES
    }
    rows = queries.gmv_forecast(spark, large_dir).collect()
    horizon = Period(day("03-18"), day("03-31")).days()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(date, name, gmv[date, name]) for date in horizon for name in SUBSIDIARIES],
    )
    error = sum(abs(row.forecast_gmv - row.actual_gmv) for row in rows)
    assert error < 0.75 * sum(
        abs(means[row.subsidiary] - row.actual_gmv) for row in rows
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def baseline_gmv(date):
        return 50.0 if date.weekday() == 6 else 100.0

    outlier_dates = {day("03-03"), *Period(day("03-18"), day("03-31")).days()}
    gold = [
        (date, "nacional", 9e9 if date in outlier_dates else baseline_gmv(date))
        for date in REPORTING_PERIOD.days()
    ]
    for row in forecast(create_df(spark, GOLD_SCHEMA, gold), TRAINING_PERIOD).collect():
        assert row.forecast_gmv == pytest.approx(
            baseline_gmv(row.date) if row.subsidiary == "nacional" else 0.0
        )


def test_nowcast_outperforms_provisional_gmv_without_leakage(spark, large_dir):
    rows = queries.gmv_nowcast(spark, large_dir).collect()
    error = sum(abs(row.predicted_gmv - row.settled_gmv) for row in rows)
    assert error < 0.5 * sum(abs(row.provisional_gmv - row.settled_gmv) for row in rows)
    as_of_purchases_df = read_feed(spark, large_dir, PURCHASE).where(
        arrived_before(at("03-24 09:00"))
    )
    as_of_nowcast_df = nowcast(as_of_purchases_df, day("03-24")).select(
        "date", "predicted_gmv"
    )
    assert_rows_equal(as_of_nowcast_df, [(row.date, row.predicted_gmv) for row in rows])


def test_nowcast_trains_on_full_history(spark):
    def make_old_purchase(total, arrived_at):
        return purchase(
            1,
            total=total,
            release_date=datetime(2020, 1, 6).date(),
            transaction_datetime=arrived_at,
        )

    history = [
        make_old_purchase(10.0, datetime(2020, 1, 5)),
        make_old_purchase(20.0, datetime(2020, 1, 20)),
    ]
    rows = nowcast(
        create_df(spark, PURCHASE.schema, [*history, purchase(2, released="03-23")]),
        day("03-24"),
    ).collect()
    assert [row.predicted_gmv for row in rows] == [0.0] * 6 + [200.0]


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_gmv_models_predict_every_date_on_sparse_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecasts = [
        row.forecast_gmv for row in queries.gmv_forecast(spark, data_dir).collect()
    ]
    assert len(forecasts) == 28 and all(0 <= value < math.inf for value in forecasts)

    def get_daily_gmv(predicate):
        return dict(
            connect_duckdb(data_dir)
            .sql(f"SELECT date, sum(gmv) FROM ({sql.gold(predicate)}) GROUP BY ALL")
            .fetchall()
        )

    provisional = get_daily_gmv(sql.known_before("TIMESTAMP '2026-03-24 09:00:00'"))
    settled = get_daily_gmv("true")
    rows = queries.gmv_nowcast(spark, data_dir).collect()
    dates = Period(day("03-17"), day("03-23")).days()
    expected = [
        (date, provisional.get(date) or 0.0, settled.get(date) or 0.0) for date in dates
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_gmv) for row in rows)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [(queries.payment_propensity, "paid"), (queries.refund_risk, "refunded")],
)
def test_outcome_models_meet_holdout_auc_and_calibration_thresholds(
    spark, medium_dir, query, outcome
):
    scored_pdf = query(spark, medium_dir).toArrow().to_pandas()
    assert compute_roc_auc(scored_pdf[outcome], scored_pdf.probability) > 0.66
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=0.03
    )


def test_all_holdout_purchases_are_scored_despite_missing_features(spark, messy_dir):
    expected = connect_duckdb(messy_dir).sql(f"""
        SELECT {sql.PURCHASE_KEY}, count(*) FILTER (purchase_status IN ('APROVADA', 'REEMBOLSADA')) > 0
        FROM purchase WHERE purchase_id IS NOT NULL AND purchase_partition IS NOT NULL
        GROUP BY ALL HAVING min(order_date) >= DATE '2026-03-01'
    """)
    rows = queries.payment_propensity(spark, messy_dir).collect()
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())
    assert all(0 <= row.probability <= 1 for row in rows)


def test_outcome_scores_have_no_target_leakage(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    scores_df = predict_outcome(
        build_checkouts(bronze), "paid", SCORING_START_DATE
    ).drop("paid")
    holdout_df, other_df = (
        bronze.purchases.join(scores_df, list(PURCHASE.key), how)
        for how in ("semi", "anti")
    )
    holdout_df = holdout_df.withColumn("purchase_status", F.lit(CANCELLED)).drop(
        "release_date", ARRIVAL_TIME
    )
    modified_bronze = bronze._replace(
        purchases=other_df.unionByName(
            holdout_df.union(holdout_df), allowMissingColumns=True
        )
    )
    assert_rows_equal(
        predict_outcome(
            build_checkouts(modified_bronze), "paid", SCORING_START_DATE
        ).drop("paid"),
        scores_df,
    )


@pytest.mark.parametrize(("earlier", "probability"), [([], 0.5), ([purchase(1)], 1.0)])
def test_scores_fall_back_to_base_rate_on_empty_or_single_class_training_data(
    spark, earlier, probability
):
    checkouts_df = build_checkouts(
        feeds(spark, [*earlier, purchase(2, order_date=SCORING_START_DATE)])
    )
    assert_rows_equal(
        predict_outcome(checkouts_df, "paid", SCORING_START_DATE),
        [(2, 202601, True, probability)],
    )


def test_injected_anomalies_rank_highest_unless_excluded_by_validation(spark):
    rng = random.Random(0)
    purchase_ids = range(400)
    purchases = [purchase(n, STARTED, None) for n in purchase_ids]
    purchases += [
        purchase(n, arrived=f"01-05 10:{rng.randint(4, 20):02}")
        for n in purchase_ids
        if n != 2
    ]
    purchases += [
        purchase(n, arrived=f"01-05 11:{minute:02}")
        for n in (1, 4)
        for minute in range(50)
    ]
    purchases += [
        purchase(2, arrived="03-05 10:00"),
        purchase(3, arrived="01-05 12:00", buyer_id=2),
    ]
    items = [item(n, quantity=3 if n == 4 else 2) for n in purchase_ids]

    ranked = rank_anomalies(
        build_valid_histories(feeds(spark, purchases, items, map(extra, purchase_ids))),
        min_bits=5,
    ).collect()
    reasons = {row.purchase_id: row.unusual_because for row in ranked}
    assert reasons.keys() == {1, 2, 3}
    assert (
        "purchase_rows=52" in reasons[1]
        and "minutes_to_outcome" in reasons[2]
        and "party_changes=1" in reasons[3]
    )
    assert ranked == sorted(ranked, key=lambda row: -row.anomaly_score)


def test_anomaly_results_are_not_truncated(spark):
    is_anomaly = F.col("id") % 400 == 0
    features = [
        F.when(is_anomaly, 2.0**power).otherwise(2.0**50).alias(f"measure_{power}")
        for power in (0, 9, 60, 900)
    ]
    histories_df = spark.range(100_000).selectExpr(
        "id", "id AS purchase_id", "1 AS purchase_partition", "'a' AS outcome"
    )
    ranked_df = rank_anomalies(histories_df.select(*PURCHASE.key, "outcome", *features))
    assert_rows_equal(
        ranked_df.select("purchase_id"), [(n,) for n in range(0, 100_000, 400)]
    )


@pytest.mark.parametrize(
    ("folder", "any_found"), [("medium_dir", True), ("empty_dir", False)]
)
def test_anomaly_results_are_deterministic_and_exclude_version_conflicts(
    spark, request, folder, any_found
):
    data_dir = request.getfixturevalue(folder)
    first_run, second_run = (
        queries.anomalous_histories(spark, data_dir).collect() for _ in range(2)
    )
    assert first_run == second_run and bool(first_run) == any_found
    conflicts = (
        version_conflicts(spark, data_dir).where("feed != 'product_item'").collect()
    )
    assert not {row[:2] for row in first_run} & {
        (row.record_id, row.record_partition) for row in conflicts
    }


def test_pending_gmv_meets_auc_and_total_thresholds_without_leakage(spark, large_dir):
    estimates_df = queries.pending_gmv(spark, large_dir)
    scored_pdf = estimates_df.toArrow().to_pandas()
    assert (
        scored_pdf.paid_later.sum() >= 100
        and compute_roc_auc(scored_pdf.paid_later, scored_pdf.probability) > 0.9
    )
    assert (
        0.5
        < total_pending(estimates_df)
        / scored_pdf.open_value[scored_pdf.paid_later].sum()
        < 2
    )
    as_of_estimates_df = estimate_pending(
        bronze_as_of(read_bronze(spark, large_dir), at("04-01 09:00")),
        at("04-01 09:00"),
    )
    assert_rows_equal(
        as_of_estimates_df.drop("paid_later"), estimates_df.drop("paid_later")
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_all_pending_purchases_are_estimated(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cutoff_filter = sql.known_before("TIMESTAMP '2026-04-01 09:00:00'")
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT {sql.PURCHASE_KEY}, subsidiary, coalesce(purchase_total_value, 0), paid
        FROM ({sql.silver(cutoff_filter)}) JOIN (
            SELECT {sql.PURCHASE_KEY}, count(*) FILTER (purchase_status IN ('APROVADA', 'REEMBOLSADA')) > 0 AS paid
            FROM purchase GROUP BY ALL
            HAVING count(*) FILTER ({cutoff_filter} AND purchase_status IN ('APROVADA', 'CANCELADA', 'REEMBOLSADA')) = 0
        ) USING ({sql.PURCHASE_KEY})
    """)
    rows = queries.pending_gmv(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in rows], expected.fetchall())
    assert all(
        0 <= row.probability <= 1
        and row.pending_gmv == row.open_value * row.probability
        for row in rows
    )
