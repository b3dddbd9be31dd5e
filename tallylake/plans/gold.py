"""Gold: gross merchandise value (GMV) per release date and subsidiary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.feeds import CANCELLED, Bronze
from tallylake.functions import money
from tallylake.functions.purchases import has_status
from tallylake.operators.joins import join_null_safe
from tallylake.periods import Period
from tallylake.plans.silver import (
    LATEST_ARRIVAL_POLICY,
    VersionPolicy,
    purchases_by_subsidiary,
)

# GMV is gross, so it includes refunded purchases and those with an unrecognized status.
EXCLUDED_STATUSES = (CANCELLED,)

GOLD_TABLE = "daily_gmv"
GOLD_KEY = ("date", "subsidiary")


def is_released() -> Column:
    """Return whether a purchase's payment has been released."""
    return F.col("release_date").isNotNull()


def has_counted_status(excluded: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """Return whether a purchase's status is non-null and has no exact match in `excluded`."""
    return F.col("purchase_status").isNotNull() & ~has_status(*excluded)


def counts_toward_gmv(
    period: Period | None = None, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> Column:
    """Return whether a current purchase has an eligible status and is released, within `period` if given."""
    is_eligible = is_released() & has_counted_status(excluded)
    return is_eligible if period is None else is_eligible & period.holds("release_date")


def aggregate_sales(
    eligible_purchases: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Aggregate the `purchases` count and `gmv` by release `date` and any `group_by` columns."""
    return eligible_purchases.groupBy(
        F.col("release_date").alias("date"), *group_by
    ).agg(
        F.count("*").alias("purchases"),
        money.total("purchase_total_value").alias("gmv"),
    )


def daily_sales(
    silver: DataFrame, period: Period, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Aggregate `purchases` and `gmv` by date and subsidiary (including null). Days without sales are omitted."""
    return aggregate_sales(
        silver.where(counts_toward_gmv(period, excluded)), "subsidiary"
    )


def build_gold(
    silver: DataFrame, period: Period, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Build the gold table: `date`, `subsidiary` and `gmv`, which is null if all of a group's totals are null."""
    return daily_sales(silver, period, excluded).drop("purchases")


def gold_from_bronze(
    bronze: Bronze, period: Period, policy: VersionPolicy = LATEST_ARRIVAL_POLICY
) -> DataFrame:
    """Build the gold table directly from the raw feeds."""
    return build_gold(purchases_by_subsidiary(bronze, policy), period)


def sort_for_report(gold: DataFrame) -> DataFrame:
    """Sort by date, then subsidiary, with the null subsidiary last."""
    return gold.orderBy("date", F.asc_nulls_last("subsidiary"))


def diff_gold(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the groups `added`, `removed` or `changed` since publication, for published dates only.

    A group has changed if its GMV is null on exactly one side or differs by more than half a cent.
    """
    old = published.select(
        *GOLD_KEY, F.col("gmv").alias("published_gmv"), F.lit(True).alias("was_there")
    )
    new = recomputed.select(
        *GOLD_KEY, F.col("gmv").alias("current_gmv"), F.lit(True).alias("is_there")
    )
    old_gmv = F.col("published_gmv")
    new_gmv = F.col("current_gmv")
    change_type = (
        F.when(F.col("was_there").isNull(), "added")
        .when(F.col("is_there").isNull(), "removed")
        .when(
            (old_gmv.isNull() != new_gmv.isNull())
            | ((old_gmv != new_gmv) & money.amounts_differ(old_gmv, new_gmv)),
            "changed",
        )
    )
    return (
        join_null_safe(old, new, GOLD_KEY, "full")
        .withColumn(
            "date_is_published", F.bool_or("was_there").over(Window.partitionBy("date"))
        )
        .where(F.col("date_is_published") & change_type.isNotNull())
        .select(*GOLD_KEY, change_type.alias("difference"), old_gmv, new_gmv)
    )
