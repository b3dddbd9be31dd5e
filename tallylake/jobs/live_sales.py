"""Incrementally maintained daily sales aggregates. Update cost scales with the number of changed purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallylake.feeds import DATE, DOUBLE, LONG, STRING, build_schema
from tallylake.functions import money
from tallylake.operators.joins import concat
from tallylake.periods import Period
from tallylake.plans.gold import GOLD_KEY, GOLD_TABLE, counts_toward_gmv
from tallylake.sources.snapshots import MonthlyTable, Snapshot

# Whole cents can be added and retracted exactly, unless the sum includes NaN or an extreme amount. Each
# such outlier is stored in a separate row, which is deleted when its last purchase is retracted.
_LARGEST_SUMMED_AMOUNT = 1e9
_SUMS_SCHEMA = build_schema(
    purchases=LONG,
    priced=LONG,
    cents=DOUBLE,
    dust=DOUBLE,
    itemised=LONG,
    units=DecimalType(38),
)
_SALES_TABLE = MonthlyTable(
    GOLD_TABLE,
    build_schema(
        date=DATE,
        subsidiary=STRING,
        outlier=DOUBLE,
        **{field.name: field.dataType for field in _SUMS_SCHEMA},
    ),
)


def adjust_sales(
    snapshot: Snapshot, signed: DataFrame, period: Period | None = None
) -> None:
    """Add purchases with `sign` 1 to the aggregates and retract those with -1. Empty groups are removed.

    `signed` holds silver rows. If the item columns are missing, units remain null.
    """
    sign = F.col("sign").cast(LONG)
    amount = F.col("purchase_total_value")
    quantity = (
        F.col("item_quantity") if "item_quantity" in signed.columns else F.lit(None)
    )
    is_in_range = F.abs(amount) <= _LARGEST_SUMMED_AMOUNT
    cents, remainder = money.split_amount(F.when(is_in_range, amount))
    deltas = signed.where(counts_toward_gmv(period)).select(
        F.col("release_date").alias("date"),
        "subsidiary",
        F.when(~is_in_range, amount).alias("outlier"),
        sign.alias("purchases"),
        F.when(amount.isNotNull(), sign).alias("priced"),
        (sign * cents).alias("cents"),
        (sign * remainder).alias("dust"),
        F.when(quantity.isNotNull(), sign).alias("itemised"),
        (quantity.cast(DecimalType(19)) * sign).alias("units"),
    )
    groups = concat([snapshot.read(_SALES_TABLE), deltas]).groupBy(*GOLD_KEY, "outlier")
    sums = groups.agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in _SUMS_SCHEMA
        )
    )
    snapshot.replace(_SALES_TABLE, sums.where(F.col("purchases") > 0))


def read_sales(snapshot: Snapshot) -> DataFrame:
    """Return `purchases`, `gmv` and `units` per date and subsidiary. A sum is null if all its inputs are null."""

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    gmv = money.combine_amount(sum_or_zero("cents"), sum_or_zero("dust")) + sum_or_zero(
        F.col("outlier") * F.col("purchases")
    )
    groups = snapshot.read(_SALES_TABLE).groupBy(*GOLD_KEY)
    return groups.agg(
        F.sum("purchases").alias("purchases"),
        F.when(F.sum("priced") > 0, gmv).alias("gmv"),
        F.when(F.sum("itemised") > 0, F.sum("units").cast(LONG)).alias("units"),
    )
