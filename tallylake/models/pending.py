"""Estimate pending GMV from purchases that are not yet paid or cancelled.

A purchase's payment propensity gives its prior odds of being paid. Bayes' rule then updates the odds
with the likelihood ratio, paid versus unpaid, of still being undecided after the same wait time.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, PURCHASE, Bronze
from tallylake.functions import money
from tallylake.functions.logic import all_not_null, any_row_matches, holds
from tallylake.functions.purchases import is_decided, is_paid, arrived_before
from tallylake.functions.time import interval_to_minutes, timestamp_ntz_literal
from tallylake.models.outcomes import build_checkouts, score_outcome
from tallylake.plans.silver import bronze_as_of, purchases_by_subsidiary
from tallylake.sources.scratch import materialize

log = logging.getLogger(__name__)

_BINS_PER_DOUBLING = 4
# Sentinel larger than the bin of any possible interval between two timestamps.
_NEVER_BIN = 200


def estimate_pending(
    bronze: Bronze, cutoff: datetime, min_age: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return `open_value`, `probability` and `pending_gmv` for each purchase undecided at `cutoff`.

    Training uses only rows that arrived before the cutoff, for purchases at least `min_age` old.
    `paid_later` comes from later rows and is included for backtesting; it does not affect the estimate.
    """
    snapshot = bronze_as_of(bronze, cutoff)
    wait_times = materialize(_compute_wait_times(bronze.purchases, cutoff))
    is_mature = holds(F.col("first_seen") < timestamp_ntz_literal(cutoff - min_age))
    features = build_checkouts(snapshot).join(wait_times, list(PURCHASE.key), "right")
    propensities = score_outcome(
        features, "paid", learned=is_mature, scored=~F.col("decided")
    )

    likelihood_ratio = F.lit(_wait_likelihood_ratios(wait_times.where(is_mature)))[
        _wait_bin(timestamp_ntz_literal(cutoff))
    ]
    paid_weight = F.col("probability") * likelihood_ratio
    open_value = F.coalesce("purchase_total_value", F.lit(0.0))
    estimates = materialize(
        propensities.join(wait_times, list(PURCHASE.key))
        .join(purchases_by_subsidiary(snapshot), list(PURCHASE.key))
        .withColumn(
            "probability",
            F.round(paid_weight / (paid_weight + (1 - F.col("probability"))), 6),
        )
        .select(
            *PURCHASE.key,
            "subsidiary",
            open_value.alias("open_value"),
            "paid_later",
            "probability",
        )
        .withColumn("pending_gmv", F.col("open_value") * F.col("probability"))
    )
    log.info("GMV pending at %s: %.2f", cutoff, total_pending(estimates))
    return estimates


def total_pending(estimates: DataFrame) -> float:
    """Sum the expected GMV over the output of `estimate_pending`."""
    return estimates.agg(money.total_or_zero("pending_gmv")).first()[0]


def _compute_wait_times(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    before_cutoff = arrived_before(cutoff)
    arrival_time = F.col(ARRIVAL_TIME)
    events_by_purchase = purchases.where(all_not_null(*PURCHASE.key)).groupBy(
        *PURCHASE.key
    )
    return events_by_purchase.agg(
        any_row_matches(before_cutoff).alias("known"),
        F.min(F.when(before_cutoff, arrival_time)).alias("first_seen"),
        F.min(F.when(before_cutoff & is_decided(), arrival_time)).alias("decided_at"),
        any_row_matches(before_cutoff & is_decided()).alias("decided"),
        any_row_matches(before_cutoff & is_paid()).alias("was_paid"),
        any_row_matches(~before_cutoff & is_paid()).alias("paid_later"),
    ).where("known")


def _wait_bin(end_time: Column) -> Column:
    minutes = interval_to_minutes(end_time - F.col("first_seen"))
    return F.coalesce(
        F.floor(_BINS_PER_DOUBLING * F.log2(1 + minutes)), F.lit(_NEVER_BIN)
    ).cast("int")


def _wait_likelihood_ratios(wait_times: DataFrame) -> list[float]:
    """Return P(still undecided | paid) / P(still undecided | unpaid) for each wait-time bin."""
    valid_wait_times = wait_times.where(
        ~F.col("decided") | F.col("decided_at").isNotNull()
    )
    counts = {True: Counter(), False: Counter()}
    for was_paid, decision_bin, count in (
        valid_wait_times.groupBy("was_paid", _wait_bin(F.col("decided_at")))
        .count()
        .collect()
    ):
        counts[was_paid][decision_bin] = count

    def estimate_survival(bin_counts: Counter[int], wait_bin: int) -> float:
        survivors = sum(
            count
            for decision_bin, count in bin_counts.items()
            if decision_bin > wait_bin
        )
        return (survivors + (bin_counts[wait_bin] + 1) / 2) / (bin_counts.total() + 1)

    return [
        estimate_survival(counts[True], i) / estimate_survival(counts[False], i)
        for i in range(_NEVER_BIN + 1)
    ]
