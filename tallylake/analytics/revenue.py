"""Revenue reports: GMV rule variants, net revenue, and breakdowns by product, producer and buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.feeds import ARRIVAL_TIME, ARRIVAL_DATE, COST, PURCHASE, REFUNDED
from tallylake.functions import money
from tallylake.functions.purchases import has_status, lifecycle_rank
from tallylake.functions.time import month_key
from tallylake.operators.sequences import order_within_keys, row_number, running_sum
from tallylake.operators.sketches import approx_rolling_distinct
from tallylake.operators.versions import total_order_columns
from tallylake.periods import Period
from tallylake.plans.gold import counts_toward_gmv
from tallylake.sources.scratch import materialize

_AMOUNT_COLUMN = "purchase_total_value"

# Rows are numbered within each date and offset by the row count of earlier dates, so the only
# unpartitioned window runs over one row per date.
_MONTH_TO_DATE_SQL = """
WITH days AS (
    SELECT date, sum(count(*)) OVER (ORDER BY date) - count(*) AS rows_before
    FROM IDENTIFIER(:gold)
    GROUP BY date
)
SELECT date, subsidiary, gmv,
       sum(gmv) OVER (PARTITION BY subsidiary, trunc(date, 'MONTH') ORDER BY date) AS month_to_date,
       rows_before + row_number() OVER (PARTITION BY date ORDER BY subsidiary NULLS LAST) AS row_no
FROM IDENTIFIER(:gold) JOIN days USING (date)
ORDER BY row_no
"""


def month_to_date(spark: SparkSession, gold_table: str) -> DataFrame:
    """Return a registered gold table with row numbers and month-to-date GMV per subsidiary."""
    return spark.sql(_MONTH_TO_DATE_SQL, {"gold": gold_table})


def compute_gmv_by_rule_variant(events: DataFrame, period: Period) -> DataFrame:
    """Compute daily GMV from the raw purchase feed under the default rules and each single-rule variant.

    One scan and shuffle of the feed finds each key's latest version by arrival and by lifecycle. Both stay
    in one row, which is ranked within its id before unpivoting, so no task sorts more rows than it has read.
    """

    def sale_struct(version_col: str) -> Column:
        return F.struct(
            *(
                F.col(version_col)[name].alias(name)
                for name in ("release_date", "purchase_status", _AMOUNT_COLUMN)
            )
        )

    # The arrival date is the last tie-breaker, so dropping it cannot change GMV.
    order_cols = total_order_columns(
        events.select(*PURCHASE.columns).drop(ARRIVAL_DATE),
        ["purchase_id"],
        [ARRIVAL_TIME],
    )
    latest_by_arrival = F.max(F.struct(*order_cols))
    latest_by_lifecycle = F.max(F.struct(lifecycle_rank(), *order_cols))
    is_latest_for_id = (
        F.row_number().over(Window.partitionBy("record_id").orderBy(F.desc("newest")))
        == 1
    )
    policies = {
        "default": sale_struct("newest"),
        "lifecycle": F.col("furthest"),
        "unique_ids": F.when(F.col("leads_its_id"), sale_struct("newest")),
    }
    eligible_sales = (
        events.groupBy(*PURCHASE.record_key())
        .agg(latest_by_arrival.alias("newest"), latest_by_lifecycle.alias("furthest"))
        .withColumns(
            {"furthest": sale_struct("furthest"), "leads_its_id": is_latest_for_id}
        )
        .select(*(sale.alias(name) for name, sale in policies.items()))
        .unpivot([], list(policies), "policy", "sale")
        .select("policy", "sale.*")
        .where(counts_toward_gmv(period))
    )
    policy_filters = {name: F.col("policy") == name for name in policies}
    variants = {
        "gmv_default": policy_filters["default"],
        "gmv_no_refunds": policy_filters["default"] & ~has_status(REFUNDED),
        "gmv_lifecycle": policy_filters["lifecycle"],
        "gmv_unique_ids": policy_filters["unique_ids"],
    }
    return eligible_sales.groupBy(F.col("release_date").alias("date")).agg(
        *(
            money.total_or_zero(F.when(condition, F.col(_AMOUNT_COLUMN))).alias(name)
            for name, condition in variants.items()
        )
    )


def compute_net_revenue(
    silver: DataFrame, costs: DataFrame, period: Period
) -> DataFrame:
    """Compute daily GMV per subsidiary, net of refunds, VAT and installment costs. Expects current cost rows."""
    amounts = {
        "gmv": F.col(_AMOUNT_COLUMN),
        "refunded": F.when(has_status(REFUNDED), F.col(_AMOUNT_COLUMN)),
        "vat": F.col("order_transaction_cost_vat_value"),
        "installment_cost": F.col("order_transaction_cost_installment_value"),
    }
    return (
        silver.where(counts_toward_gmv(period))
        .join(costs, list(COST.key), "left")
        .groupBy(F.col("release_date").alias("date"), "subsidiary")
        .agg(
            *(
                money.total_or_zero(amount).alias(name)
                for name, amount in amounts.items()
            )
        )
        .withColumn(
            "net",
            F.col("gmv") - F.col("refunded") - F.col("vat") - F.col("installment_cost"),
        )
        .withColumns({name: F.round(name, 2) for name in (*amounts, "net")})
    )


def get_best_selling_products(
    silver: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by GMV for each month and subsidiary, breaking ties by lowest product id."""
    sales = (
        silver.where(counts_toward_gmv(period) & F.col("product_id").isNotNull())
        .groupBy(
            month_key("release_date").alias("release_month"), "subsidiary", "product_id"
        )
        .agg(
            F.count("*").alias("purchases"),
            F.round(money.total_or_zero(_AMOUNT_COLUMN), 2).alias("gmv"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("release_month", "subsidiary").orderBy(
            F.desc("gmv"), "product_id"
        )
    )
    ranked = sales.select(
        "release_month",
        "subsidiary",
        rank.alias("product_rank"),
        "product_id",
        "purchases",
        "gmv",
    )
    return ranked.where(F.col("product_rank") <= top_n)


def build_producer_statements(purchases: DataFrame, period: Period) -> DataFrame:
    """Return each producer's current GMV-eligible purchases, numbered in release order, with running GMV."""
    columns = [*PURCHASE.key, "release_date", _AMOUNT_COLUMN]
    entries = materialize(
        purchases.where(counts_toward_gmv(period)).select("producer_id", *columns)
    )
    cents, remainder = money.split_amount(F.coalesce(_AMOUNT_COLUMN, F.lit(0.0)))
    running_gmv = F.round(money.combine_amount(F.col("cents"), F.col("dust")), 2)
    return (
        order_within_keys(
            entries,
            ["producer_id"],
            [F.asc_nulls_last(name) for name in ("release_date", *PURCHASE.key)],
        )
        .with_columns(
            entry_no=row_number(), cents=running_sum(cents), dust=running_sum(remainder)
        )
        .rows()
        .select("producer_id", "entry_no", *columns, running_gmv.alias("running_gmv"))
    )


def compute_cohort_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate current GMV-eligible purchases into monthly buyers, purchases and GMV by first-purchase month."""
    buyer_months = (
        purchases.where(counts_toward_gmv() & F.col("buyer_id").isNotNull())
        .groupBy("buyer_id", month_key("release_date").alias("release_month"))
        .agg(F.count("*").alias("purchases"), money.total(_AMOUNT_COLUMN).alias("gmv"))
    )
    return (
        buyer_months.withColumn(
            "cohort_month", F.min("release_month").over(Window.partitionBy("buyer_id"))
        )
        .groupBy("cohort_month", "release_month")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            money.total("gmv").alias("gmv"),
        )
    )


def estimate_active_buyers(purchases: DataFrame, period: Period) -> DataFrame:
    """Count current GMV-eligible purchases per day and estimate distinct buyers over the last 1, 7 and 30 days."""
    eligible_sales = purchases.where(counts_toward_gmv(period)).select(
        F.col("release_date").alias("date"), "buyer_id"
    )
    window_days = {f"buyers_{days}": days for days in (1, 7, 30)}
    return approx_rolling_distinct(
        eligible_sales, "date", "buyer_id", window_days
    ).withColumnRenamed("row_count", "purchases")
