"""Audits of delivery issues in the purchase feed and their impact on GMV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, CANCELLED, PURCHASE, STARTED
from tallylake.functions import money
from tallylake.functions.purchases import business_date, has_status, is_paid
from tallylake.operators.joins import join_null_safe
from tallylake.operators.sequences import order_within_keys, lag
from tallylake.operators.versions import latest_first_order
from tallylake.periods import Period
from tallylake.plans.silver import current_purchases

SCENARIOS = ("duplicate", "correction", "late", "none")


def label_fault_scenarios(purchases: DataFrame) -> DataFrame:
    """Label each purchase key with the first matching fault `scenario`.

    A `duplicate` has two identical rows, a `correction` has two different totals, and a `late`
    purchase's first start event arrived after its latest business date.
    """
    amount = F.col("purchase_total_value")
    started_at = F.min(F.when(has_status(STARTED), F.col(ARRIVAL_TIME)))
    scenario = (
        F.when(F.max("copies") > 1, "duplicate")
        .when(money.amounts_differ(F.max(amount), F.min(amount)), "correction")
        .when(F.to_date(started_at) > F.max(business_date()), "late")
        .otherwise("none")
    )
    distinct_rows = purchases.groupBy(*PURCHASE.columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_rows.groupBy(*PURCHASE.key).agg(scenario.alias("scenario"))


def scenario_shares(labelled_purchases: DataFrame) -> DataFrame:
    """Return each scenario's `purchases` count and share of affected purchases, plus the overall affected share."""
    counts = labelled_purchases.agg(
        *(F.count_if(F.col("scenario") == name).alias(name) for name in SCENARIOS),
        F.count("*").alias("all"),
    )
    affected_count = F.col("all") - F.col("none")
    share_of_affected = F.when(
        F.col("scenario") != "none", F.try_divide("purchases", affected_count)
    )
    scenario_structs = [
        F.struct(F.lit(name).alias("scenario"), F.col(name).alias("purchases"))
        for name in SCENARIOS
    ]
    return counts.select("*", F.inline(F.array(*scenario_structs))).select(
        "scenario",
        "purchases",
        F.coalesce(share_of_affected, F.lit(0.0)).alias("share_of_affected"),
        F.coalesce(F.try_divide(affected_count, "all"), F.lit(0.0)).alias(
            "affected_share"
        ),
    )


def find_rolled_back_purchases(purchases: DataFrame) -> DataFrame:
    """Find paid purchases whose latest row is a start event, with the details of their last payment."""
    restarted = current_purchases(purchases).where(
        has_status(STARTED) & F.col("release_date").isNull()
    )
    latest_payments = current_purchases(
        purchases.where(is_paid() & F.col("release_date").isNotNull())
    )
    return join_null_safe(
        restarted.select(*PURCHASE.key, F.col(ARRIVAL_TIME).alias("rolled_back_at")),
        latest_payments.select(
            *PURCHASE.key,
            F.col("purchase_status").alias("paid_status"),
            "release_date",
            F.col("purchase_total_value").alias("lost_value"),
            F.col(ARRIVAL_TIME).alias("paid_at"),
        ),
        PURCHASE.key,
        "inner",
    )


def summarize_row_outcomes(purchases: DataFrame, period: Period) -> DataFrame:
    """Reconcile raw rows with gold, returning the row count and total value per lake partition and outcome.

    Every raw row has exactly one outcome, and the `counted` rows sum to the GMV for `period`.
    """
    events = purchases.select(*PURCHASE.columns)
    payload = F.struct(*(name for name in PURCHASE.columns if name not in PURCHASE.key))
    outcome = (
        F.when(F.col("newer") == payload, "repeat")
        .when(F.col("newer").isNotNull(), "superseded")
        .when(F.col("release_date").isNull(), "not_released")
        .when(F.col("purchase_status").isNull(), "null_status")
        .when(has_status(CANCELLED), "cancelled")
        .when(~period.holds("release_date"), "out_of_range")
        .otherwise("counted")
    )
    return (
        order_within_keys(
            events,
            PURCHASE.key,
            latest_first_order(events, PURCHASE.key, [ARRIVAL_TIME]),
        )
        .with_columns(newer=lag(payload))
        .rows()
        .groupBy(PURCHASE.partition, outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            money.total("purchase_total_value").alias("total_value"),
        )
    )
