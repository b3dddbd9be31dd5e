"""Detect anomalies among purchases that pass every rule-based data quality check.

Each purchase history is described by a few measures from the three feeds. The model is a histogram of
each measure among purchases with the same outcome, and a history's score is how improbable its bins
are, in bits (the histogram-based outlier score, or HBOS, of Goldstein and Dengel, 2012). The score is
a sum over the measures, so it can be attributed to individual ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import (
    ARRIVAL_TIME,
    EXTRA_INFO,
    ITEM,
    PURCHASE,
    STARTED,
    STATUSES,
    SUBSIDIARIES,
    Bronze,
    Feed,
)
from tallylake.functions import money
from tallylake.functions.logic import any_true, any_row_matches
from tallylake.functions.purchases import has_status, is_decided, lifecycle_rank
from tallylake.operators.joins import lookup
from tallylake.operators.versions import find_version_conflicts
from tallylake.plans.silver import current, current_purchases
from tallylake.quality.checks import date_flags, lifecycle_flags
from tallylake.quality.rules import (
    event_rules,
    failed_rules,
    item_rules,
    is_outside_domain,
)
from tallylake.sources.scratch import materialize

# A history is reported if it is about a billion times less probable than the most typical one.
MIN_ANOMALY_BITS = 30.0

_MAX_REASONS = 3
_ID_COLUMNS = (*PURCHASE.key, "outcome")


def rank_anomalies(
    histories: DataFrame, min_bits: float = MIN_ANOMALY_BITS
) -> DataFrame:
    """Return the purchases from `build_valid_histories` that score above `min_bits`, highest first.

    Each row lists its top contributing measures. A measure in its most frequent bin contributes 0.
    """
    observations = _unpivot_measures(materialize(histories))
    bin_key = ["outcome", "measure", "bin"]
    max_count = F.max("count").over(Window.partitionBy("outcome", "measure"))
    histogram = (
        observations.groupBy(*bin_key)
        .count()
        .select(*bin_key, F.log2(max_count / F.col("count")).alias("bits"))
    )
    # Safe to broadcast: a double has about 2,000 signed magnitudes, which bounds the bins per outcome and measure.
    model = F.broadcast(histogram.where(F.col("bits") > 0))

    top_measures = F.slice(
        F.sort_array(F.collect_list(F.struct("bits", "measure", "value")), False),
        1,
        _MAX_REASONS,
    )
    reasons = F.transform(
        top_measures,
        lambda entry: F.concat_ws("=", entry["measure"], F.round(entry["value"], 2)),
    )
    scored = observations.join(model, bin_key).groupBy(*_ID_COLUMNS)
    scored = scored.agg(
        F.round(F.sum("bits"), 6).alias("anomaly_score"),
        F.array_join(reasons, ", ").alias("unusual_because"),
    )
    return scored.where(F.col("anomaly_score") > min_bits).orderBy(
        F.desc("anomaly_score"), *PURCHASE.key
    )


def build_valid_histories(bronze: Bronze) -> DataFrame:
    """Return the key, `outcome` and measures of each purchase that passes the quality checks on all three feeds.

    The checks cover required fields, domains, totals, referential integrity, lifecycle, dates and
    conflicts between versions with the same arrival time.
    """
    purchases = (
        current_purchases(bronze.purchases)
        .join(_purchase_history(bronze.purchases), list(PURCHASE.key))
        .join(_extra_info_history(bronze.extra_info), list(EXTRA_INFO.key))
    )
    items = current(bronze.items, ITEM).select(
        *ITEM.key, "product_id", "item_quantity", "purchase_value"
    )
    enriched = lookup(
        purchases,
        items.join(_item_history(bronze.items), list(ITEM.key)),
        ITEM.key,
        "inner",
    )
    mean_prices = bronze.items.groupBy("product_id").agg(
        _geometric_mean("purchase_value").alias("usual_price")
    )
    enriched = lookup(enriched, mean_prices, ["product_id"])
    measures = {
        "purchase_rows": F.col("purchase_rows"),
        "item_rows": F.col("item_rows"),
        "extra_info_rows": F.col("extra_info_rows"),
        "total": F.col("purchase_total_value"),
        "quantity": F.col("item_quantity"),
        "total_change": F.col("total_change"),
        "price_change": F.col("price_change"),
        "percent_off_usual_price": F.rint(
            10 * F.try_divide("purchase_value", "usual_price")
        )
        * 10
        - 100,
        "party_changes": F.col("party_changes")
        + F.col("subsidiary_changed").cast("int"),
        "release_moved_days": F.col("release_moved_days"),
        "days_to_first_event": F.datediff(F.to_date("first_event"), "order_date"),
        "days_active": F.datediff(F.to_date(ARRIVAL_TIME), F.to_date("first_event")),
        "minutes_to_outcome": _minutes_between("started", "decided"),
        "days_to_item": F.datediff(F.to_date("first_item"), "order_date"),
        "minutes_to_extra_info": _minutes_between("started", "first_extra_info"),
    }
    return enriched.where(failed_rules(item_rules()).isNull()).select(
        *PURCHASE.key,
        "outcome",
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )


def _purchase_history(purchases: DataFrame) -> DataFrame:
    flags = lifecycle_flags() | {
        "bad_event": any_row_matches(
            failed_rules(event_rules() | date_flags()).isNotNull()
        )
    }
    histories = purchases.groupBy(*PURCHASE.key).agg(
        *(flag.alias(name) for name, flag in flags.items()),
        F.get(F.lit(list(STATUSES)), (F.max(lifecycle_rank()) - 1).cast("int")).alias(
            "outcome"
        ),
        F.count("*").alias("purchase_rows"),
        F.min(ARRIVAL_TIME).alias("first_event"),
        F.min(F.when(has_status(STARTED), F.col(ARRIVAL_TIME))).alias("started"),
        F.min(F.when(is_decided(), F.col(ARRIVAL_TIME))).alias("decided"),
        _value_range("purchase_total_value").alias("total_change"),
        F.datediff(F.max("release_date"), F.min("release_date")).alias(
            "release_moved_days"
        ),
        sum(
            (F.min(name) != F.max(name)).cast("int")
            for name in ("buyer_id", "producer_id", "prod_item_id")
        ).alias("party_changes"),
    )
    return _drop_conflicting_keys(
        histories.where(~any_true(flags)), purchases, PURCHASE
    )


def _item_history(items: DataFrame) -> DataFrame:
    histories = items.groupBy(*ITEM.key).agg(
        F.count("*").alias("item_rows"),
        F.min(ARRIVAL_TIME).alias("first_item"),
        _value_range("purchase_value").alias("price_change"),
    )
    return _drop_conflicting_keys(histories, items, ITEM)


def _extra_info_history(extra_info: DataFrame) -> DataFrame:
    subsidiary_index = F.array_position(F.lit(list(SUBSIDIARIES)), F.col("subsidiary"))
    histories = extra_info.groupBy(*EXTRA_INFO.key).agg(
        any_row_matches(is_outside_domain("subsidiary", SUBSIDIARIES)).alias(
            "bad_subsidiary"
        ),
        F.count("*").alias("extra_info_rows"),
        F.min(ARRIVAL_TIME).alias("first_extra_info"),
        (F.min(subsidiary_index) != F.max(subsidiary_index)).alias(
            "subsidiary_changed"
        ),
    )
    return _drop_conflicting_keys(
        histories.where(~F.col("bad_subsidiary")), extra_info, EXTRA_INFO
    )


def _drop_conflicting_keys(
    histories: DataFrame, events: DataFrame, feed: Feed
) -> DataFrame:
    conflicts = find_version_conflicts(
        events.select(*feed.columns), feed.key, ARRIVAL_TIME
    )
    return histories.join(
        conflicts.select(*feed.key).distinct(), list(feed.key), "left_anti"
    )


def _value_range(column: str) -> Column:
    return F.round(F.max(column) - F.min(column), 2)


def _geometric_mean(column: str) -> Column:
    return F.round(F.exp(F.avg(F.log(column))), 2)


def _minutes_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("long") / 60


def _unpivot_measures(histories: DataFrame) -> DataFrame:
    """Return one row per history and `measure` with its `value` and `bin`, dropping null and non-finite values."""
    observations = histories.unpivot(list(_ID_COLUMNS), None, "measure", "value")
    return observations.where(
        money.finite_or_null(F.col("value")).isNotNull()
    ).withColumn("bin", _signed_log_bin(F.col("value")))


def _signed_log_bin(value: Column) -> Column:
    """Map a value to its signed logarithmic bin."""
    return (F.signum(value) * F.ceil(F.log2(1 + F.abs(value)))).cast("int")
