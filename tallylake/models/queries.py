"""Run the models on the tables in a data directory. Predictions are returned alongside actual outcomes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.feeds import PURCHASE
from tallylake.models.anomalies import (
    MIN_ANOMALY_BITS,
    build_valid_histories,
    rank_anomalies,
)
from tallylake.models.gmv import forecast, nowcast
from tallylake.models.outcomes import build_checkouts, predict_outcome
from tallylake.models.pending import estimate_pending
from tallylake.periods import REPORTING_PERIOD, Period
from tallylake.plans.gold import gold_from_bronze
from tallylake.sources.tables import read_bronze, read_feed

_TRAINING_PERIOD = Period(REPORTING_PERIOD.start, date(2026, 3, 17))
_SCORING_START_DATE = date(2026, 3, 1)


def gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    training_period: Period = _TRAINING_PERIOD,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast daily GMV per subsidiary for `days_ahead` days after the training period."""
    gold = gold_from_bronze(
        read_bronze(spark, data_dir),
        Period(training_period.start, training_period.end + timedelta(days_ahead)),
    )
    return forecast(gold, training_period, days_ahead)


def gmv_nowcast(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 3, 24)
) -> DataFrame:
    """Estimate the final value of the last week's provisional GMV, accounting for late-arriving events."""
    return nowcast(read_feed(spark, data_dir, PURCHASE), run_date)


def payment_propensity(
    spark: SparkSession, data_dir: str, score_from: date = _SCORING_START_DATE
) -> DataFrame:
    """Predict the payment probability of each recent purchase, training on earlier ones."""
    return predict_outcome(
        build_checkouts(read_bronze(spark, data_dir)), "paid", score_from
    )


def refund_risk(
    spark: SparkSession, data_dir: str, score_from: date = _SCORING_START_DATE
) -> DataFrame:
    """Predict the refund probability of each recent paid purchase, training on earlier ones."""
    return predict_outcome(
        build_checkouts(read_bronze(spark, data_dir)).where("paid"),
        "refunded",
        score_from,
    )


def pending_gmv(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 4, 1, 9)
) -> DataFrame:
    """Return the expected GMV of each purchase that was still undecided at the cutoff."""
    return estimate_pending(read_bronze(spark, data_dir), cutoff)


def anomalous_histories(
    spark: SparkSession, data_dir: str, min_bits: float = MIN_ANOMALY_BITS
) -> DataFrame:
    """Return all anomalous purchase histories that pass rule-based validation, highest score first, with reasons."""
    return rank_anomalies(build_valid_histories(read_bronze(spark, data_dir)), min_bits)
