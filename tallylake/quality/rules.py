"""Row-level validation. Each rule maps a name to a condition that is true for rows that violate it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import STATUSES
from tallylake.functions import money
from tallylake.functions.purchases import line_total
from tallylake.operators.joins import concat

FAILED_RULES = "failed_rules"


def is_outside_domain(column: str, allowed_values: Sequence[str]) -> Column:
    """Return a condition that is true if the value is null or does not exactly match an allowed value."""
    return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)


def required_rules() -> dict[str, Column]:
    """Return null checks for the required fields of a purchase event."""
    return {
        "null_buyer": F.isnull("buyer_id"),
        "null_producer": F.isnull("producer_id"),
        "null_total": F.isnull("purchase_total_value"),
    }


def event_rules() -> dict[str, Column]:
    """Return the rules that can be evaluated on a purchase event without joining other feeds."""
    return required_rules() | {
        "bad_status": is_outside_domain("purchase_status", STATUSES)
    }


def item_rules() -> dict[str, Column]:
    """Return the rules for a purchase's item. A missing item or null operand is not a violation."""
    return {
        "bad_quantity": F.col("item_quantity") <= 0,
        "bad_total": money.amounts_differ(F.col("purchase_total_value"), line_total()),
    }


def silver_rules() -> dict[str, Column]:
    """Return all validation rules for the silver layer."""
    return event_rules() | item_rules()


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of a row's failed rules, in rule order, or null if all pass."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in rules.items())
        ),
        F.lit(""),
    )


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, adding a `failed_rules` column to the invalid ones."""
    flagged_df = df.withColumn(FAILED_RULES, failed_rules(rules))
    return flagged_df.where(F.isnull(FAILED_RULES)).drop(
        FAILED_RULES
    ), flagged_df.where(F.isnotnull(FAILED_RULES))


def union_with_destination(valid_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Union the valid and quarantined rows, labeling each with its `destination`."""
    outputs = {"valid": valid_df, "quarantine": quarantined_df}
    combined_df = concat(
        df.withColumn("destination", F.lit(name)) for name, df in outputs.items()
    )
    return combined_df.select(*valid_df.columns, FAILED_RULES, "destination")
