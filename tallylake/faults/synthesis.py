"""Generate synthetic change feeds from an export of final purchase states, for a source without CDC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import (
    APPROVED,
    ARRIVAL_TIME,
    CANCELLED,
    EXTRA_INFO,
    ITEM,
    MAX_RELEASE_DAYS,
    PURCHASE,
    REFUNDED,
    STARTED,
    Bronze,
)
from tallylake.functions.draws import DeterministicRandom
from tallylake.functions.purchases import arrival_columns, has_status, line_total
from tallylake.functions.time import MINUTES_PER_DAY, month_key, add_minutes
from tallylake.plans.producers import with_owner

DEFAULT_SEED = 30

# Default distributions of final statuses and delivery faults, in percent.
STATUS_WEIGHTS = {STARTED: 30, APPROVED: 40, CANCELLED: 20, REFUNDED: 10}
SCENARIO_WEIGHTS = {"duplicate": 5, "correction": 5, "late": 10, "none": 80}

# The status sequence leading to each final status. Any other status gets only a STARTED event.
_STATUS_PATHS = {
    APPROVED: [STARTED, APPROVED],
    CANCELLED: [STARTED, CANCELLED],
    REFUNDED: [STARTED, APPROVED, REFUNDED],
}
_MINUTES_BETWEEN_EVENTS = (1, 20)


def sample_scenario(
    seed: int = DEFAULT_SEED, weights: Mapping[str, float] = SCENARIO_WEIGHTS
) -> Column:
    """Sample one fault scenario per `purchase_id`, consistently across all tables with that column."""
    return DeterministicRandom(seed, ["purchase_id"]).weighted("scenario", weights)


def plan_test_feed(
    purchases_df: DataFrame,
    seed: int = DEFAULT_SEED,
    status_weights: Mapping[str, float] = STATUS_WEIGHTS,
    scenario_weights: Mapping[str, float] = SCENARIO_WEIGHTS,
) -> DataFrame:
    """Add sampled `drawn_status`, `drawn_release_date` (paid statuses only) and `scenario` columns."""
    rng = DeterministicRandom(seed, ["purchase_id"])
    release_date = F.date_add("order_date", rng.integer("release", 0, MAX_RELEASE_DAYS))
    return purchases_df.withColumn(
        "drawn_status", rng.weighted("status", status_weights)
    ).withColumns(
        {
            "drawn_release_date": F.when(
                F.col("drawn_status").isin(APPROVED, REFUNDED), release_date
            ),
            "scenario": sample_scenario(seed, scenario_weights),
        }
    )


def generate_lifecycle_events(
    export_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Expand each exported purchase into one to three lifecycle events, numbered by `event_no`.

    The first arrives on the order date and has no release date; the others follow minutes apart.
    """
    rng = DeterministicRandom(seed, ["purchase_id"])
    status_path = F.coalesce(
        *(
            F.when(has_status(final_status), F.lit(statuses))
            for final_status, statuses in _STATUS_PATHS.items()
        ),
        F.lit([STARTED]),
    )
    step = F.col("step")
    step_delays = [
        F.when(
            step >= step_index,
            rng.integer(f"wait {step_index}", *_MINUTES_BETWEEN_EVENTS),
        ).otherwise(0)
        for step_index in range(1, max(map(len, _STATUS_PATHS.values())))
    ]
    return (
        _add_keys_and_arrival_time(export_df, seed)
        .select("*", F.posexplode(status_path).alias("step", "status"))
        .withColumns(
            {
                "event_no": step + 1,
                "purchase_status": F.col("status"),
                "release_date": F.when(step > 0, F.col("release_date")),
                "purchase_total_value": line_total(),
                **arrival_columns(add_minutes(F.col(ARRIVAL_TIME), sum(step_delays))),
            }
        )
        .drop("step", "status")
    )


def build_item_and_extra_info_feeds(
    export_df: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Build the item and extra-info feeds, using the arrival time of each purchase's first event."""
    keyed_df = _add_keys_and_arrival_time(export_df, seed)
    return keyed_df.select(*ITEM.columns), keyed_df.select(*EXTRA_INFO.columns)


def build_feeds_from_export(
    export_df: DataFrame, producer_ranges_df: DataFrame, seed: int = DEFAULT_SEED
) -> Bronze:
    """Build all three feeds without faults, assigning each purchase to the producer that owns its product."""
    events_df = generate_lifecycle_events(
        with_owner(export_df, producer_ranges_df), seed
    )
    return Bronze(
        events_df.select(*PURCHASE.columns),
        *build_item_and_extra_info_feeds(export_df, seed),
    )


def _add_keys_and_arrival_time(export_df: DataFrame, seed: int) -> DataFrame:
    """Add feed keys and the first arrival time. Both need an order date, so rows without one are dropped."""
    minute_of_day = DeterministicRandom(seed, ["purchase_id"]).integer(
        "first event", 0, MINUTES_PER_DAY - 1
    )
    return export_df.where(F.col("order_date").isNotNull()).withColumns(
        {
            "prod_item_id": F.col("purchase_id"),
            PURCHASE.partition: month_key("order_date"),
            ITEM.partition: month_key("order_date"),
            **arrival_columns(add_minutes(F.col("order_date"), minute_of_day)),
        }
    )
