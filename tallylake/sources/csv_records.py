"""Parallel reader for large CSV files with multiline quoted values.

Spark reads such a file in a single task, since a split may start inside a quoted value. However, a line starts
inside a value if and only if an odd number of quotes precede it. That count is a running sum, computed within
each split and then across the split totals. It costs one shuffle of all lines, plus one of the partial records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.sources.values import split_fields, has_valid_quoting


def find_misquoted_files(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return the `path` of each file in a text scan whose stray or unclosed quotes would break quote counting."""
    annotated_df = _with_running_line_counts(lines.where(F.col("value").contains('"')))
    open_quote, close_quote = (
        F.when(F.col(flag), '"').otherwise("")
        for flag in ("begins_inside", "ends_inside")
    )
    is_valid = has_valid_quoting(F.concat(open_quote, "value", close_quote), delimiter)
    files = annotated_df.groupBy("path").agg(
        (F.every(is_valid) & (F.max("turns") % 2 == 0)).alias("regular")
    )
    return files.where("NOT regular").select("path")


def read_records(
    lines: DataFrame, delimiter: str, line_sep: str, num_fields: int
) -> DataFrame:
    """Parse a text scan of correctly quoted CSV files into records with `num_fields` fields, skipping headers.

    Empty lines are skipped, empty fields become null, and a record with the wrong field count fails the job.
    """
    annotated_df = _with_running_line_counts(lines)
    is_partial = F.col("begins_inside") | F.col("ends_inside")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    multiline_records = annotated_df.where(is_partial).groupBy(
        "file", F.expr("(turns + 1) DIV 2")
    )
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, line_sep).alias("value"),
        F.min("filled").alias("filled"),
    )
    records = (
        annotated_df.where(~is_partial)
        .select("value", "filled")
        .unionByName(multiline_records.select("value", "filled"))
    )

    # Generator expressions prevent Spark from re-splitting a record for every field or skipping the field count check.
    fields = F.explode(F.array(split_fields(F.col("value"), delimiter))).alias("fields")
    error_expr = F.raise_error(
        F.concat(F.lit(f"expected {num_fields} fields: "), "value")
    )
    validated_fields = F.explode(
        F.array(
            F.when(F.size("fields") == num_fields, F.col("fields")).otherwise(
                error_expr
            )
        )
    )
    df = (
        records.where("filled > 1 AND value != ''")
        .select("value", fields)
        .select(validated_fields.alias("fields"))
    )
    return df.selectExpr(
        *(
            f"""nullif(replace(fields[{index}], '""', '"'), '')"""
            for index in range(num_fields)
        )
    )


def _with_running_line_counts(lines: DataFrame) -> DataFrame:
    """Add per-file running counts of non-empty lines (`filled`) and lines that toggle the quote state (`turns`)."""
    increments = {
        "turns": F.expr("""regexp_count(value, '"') % 2"""),
        "filled": F.expr("int(value != '')"),
    }
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        *(increment.alias(f"own_{name}") for name, increment in increments.items()),
    )
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = lines.groupBy("file", "split").agg(
        *(F.sum(f"own_{name}").alias(name) for name in increments)
    )
    splits = splits.withColumns(
        {
            name: F.coalesce(F.sum(name).over(prior_splits_window), F.lit(0))
            for name in increments
        }
    )

    running_window = (
        Window.partitionBy("file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(f"own_{name}").over(running_window)
        for name in increments
    }
    quote_flags = {
        "begins_inside": F.expr("(turns - own_turns) % 2 = 1"),
        "ends_inside": F.expr("turns % 2 = 1"),
    }
    return (
        lines.join(splits, ["file", "split"])
        .withColumns(running_totals)
        .withColumns(quote_flags)
    )
