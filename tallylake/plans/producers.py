"""Producer lookup by product id range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup
from tallylake.operators.ranges import range_join


def with_owner(
    df: DataFrame,
    ranges: DataFrame,
    output_col: str = "producer_id",
    *,
    strict: bool = False,
) -> DataFrame:
    """Add `output_col` with the producer whose id range contains each row's `product_id`.

    `matching_ranges` counts the matches; if ranges overlap, the smallest producer id is used. An
    unmatched product gets null or, with `strict`, fails the job with an error that includes its id.
    Product ids are deduplicated before the range join, so each is matched only once.
    """
    products = df.select("product_id").distinct()
    owners = (
        range_join(
            products, "product_id", ranges, "first_product_id", "last_product_id"
        )
        .groupBy("product_id")
        .agg(
            F.min("producer_id").alias(output_col),
            F.count("*").alias("matching_ranges"),
        )
    )
    enriched = lookup(df, owners, ["product_id"]).fillna({"matching_ranges": 0})
    if strict:
        error_message = F.format_string(
            "no producer range holds product %s", "product_id"
        )
        enriched = enriched.where(
            F.assert_true(F.col("matching_ranges") > 0, error_message).isNull()
        )
    return enriched.select(*df.columns, output_col, "matching_ranges")
