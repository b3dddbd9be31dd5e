"""Parse and audit landed CSV files, where each file has its own header and any line may be malformed.

Landed files are rows of `file_id`, `feed`, `landed_at` and `csv_text`. Spark's CSV reader applies one
schema to all files, silently repairs broken quoting and cannot report line numbers, so this module
parses the lines with string expressions instead.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallylake.feeds import (
    BRONZE_FEEDS,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    Feed,
    build_schema,
)
from tallylake.functions.logic import holds
from tallylake.operators.joins import lookup
from tallylake.sources.scratch import materialize
from tallylake.sources.values import (
    EXPORTED_PATTERNS,
    QUOTED_CONTENT_PATTERN,
    PLAIN_PATTERNS,
    parse_value_sql,
    split_fields,
)

ORIGIN_SCHEMA = build_schema(file_id=LONG, line_no=LONG)
REJECT_SCHEMA = build_schema(
    file_id=LONG,
    line_no=LONG,
    feed=STRING,
    reason=STRING,
    bad_column=STRING,
    raw_line=STRING,
)

_COLUMN_TYPES = {
    field.name: field.dataType for feed in BRONZE_FEEDS for field in feed.schema
}

# Match a well-formed record, whose quoted fields may contain line breaks, or fall back to a single line.
_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+|[^\n]*?)(?:\r?\n|\z)"

_LINES_PER_BLOCK = 2_000


def file_id() -> Column:
    """Return the file ID for a row of Spark's `binaryFile` source. A redelivered file gets a new ID."""
    return F.xxhash64("path", "modificationTime")


def as_landed_files(binary_files_df: DataFrame) -> DataFrame:
    """Convert batch or streaming rows from Spark's `binaryFile` source to the landed file schema.

    The feed name comes from the parent directory. Filtering on `landed_at` prunes files without reading them.
    """
    since_epoch = F.expr("INTERVAL 1 MILLISECOND") * F.unix_millis(
        "_metadata.file_modification_time"
    )
    return binary_files_df.select(
        file_id().alias("file_id"),
        F.element_at(F.split("path", "/"), -2).alias("feed"),
        (F.lit("1970-01-01").cast(TIMESTAMP_NTZ) + since_epoch).alias("landed_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read `<landing_dir>/<feed name>/*.csv` into a DataFrame of landed files."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return as_landed_files(reader.load(landing_dir))


def parse_lines(landed_df: DataFrame, exported: bool = False) -> DataFrame:
    """Parse each non-empty line after the header into a row for `accepted_lines` and `rejected_lines`.

    Columns are matched case-insensitively by header name, using the first occurrence of a duplicate
    name. Missing columns and empty fields are null. A line is rejected with reason `shape` if its
    quoting is malformed, its field count differs from the header's or the header is invalid.
    Otherwise, it is rejected with reason `value` if a field cannot be parsed as its column's type,
    and `bad_column` names the leftmost such column. Files from unknown feeds are skipped.

    With `exported`, files are parsed as in `csv_feeds`: quoted values may span multiple lines,
    all export value formats are accepted, and a header with a missing column is invalid.
    """
    position_exprs = []
    text_exprs = []
    value_exprs = []
    invalid_position_exprs = []
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items()):
        feed_names_sql = ", ".join(
            f"'{feed.name}'" for feed in BRONZE_FEEDS if name in feed.columns
        )
        position_exprs.append(
            f"CASE WHEN feed IN ({feed_names_sql}) THEN int(array_position(names, '{name}')) - 1 END"
        )
        text_exprs.append(f"get(fields, places[{index}]) AS {name}_text")
        value_exprs.append(
            f"{_parse_field_sql(f'{name}_text', data_type, exported)} AS {name}"
        )
        invalid_position_exprs.append(
            f"CASE WHEN {name}_text != '' AND {name} IS NULL THEN places[{index}] END"
        )
    is_well_formed = holds(F.array_size("fields") == F.array_size("names"))
    if exported:
        is_well_formed &= F.array_min("places") >= 0
    return (
        _split_into_line_blocks(landed_df, exported)
        .withColumn(
            "names", F.when(F.col("header") != "", split_fields(F.col("header")))
        )
        .withColumn("places", F.expr(f"array({', '.join(position_exprs)})"))
        .select(
            "file_id",
            "feed",
            "names",
            "places",
            "block",
            F.posexplode("lines").alias("offset", "line"),
        )
        .withColumn(
            "line_no",
            F.col("block").cast("long") * _LINES_PER_BLOCK + F.col("offset") + 1,
        )
        .where("line_no > 1 AND line != ''")
        .withColumn("fields", _evaluate_once(split_fields(F.col("line"))))
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .withColumn(
            "bad_column",
            _evaluate_once(
                F.when(
                    is_well_formed,
                    F.get(
                        "names", F.expr(f"least({', '.join(invalid_position_exprs)})")
                    ),
                )
            ),
        )
        .withColumn(
            "reason",
            F.when(~is_well_formed, "shape").when(F.isnotnull("bad_column"), "value"),
        )
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("line")))
        .select(*REJECT_SCHEMA.names, *_COLUMN_TYPES)
    )


def accepted_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid lines for one feed, with its columns followed by `file_id` and `line_no`."""
    valid_df = lines.where(F.col("reason").isNull() & (F.col("feed") == feed.name))
    return valid_df.select(*feed.columns, *ORIGIN_SCHEMA.names)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines verbatim, with their source location and rejection reason."""
    return lines.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.names)


def audit_files(landed_df: DataFrame) -> DataFrame:
    """Report each file's data line count, schema drift and duplicate status before loading.

    `repeat_of` is the ID of the earliest landed file with the same feed and content, or null for that
    file itself. Contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    header = F.col("header")
    header_names = F.transform(
        F.split(header, ","),
        lambda name: F.regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )
    expected_columns = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(feed.columns))
            for feed in BRONZE_FEEDS
        )
    )
    file_stats_df = materialize(
        _split_into_lines(landed_df)
        .withColumns(
            {
                "names": F.when(header != "", header_names).otherwise(F.array()),
                "declared": expected_columns,
            }
        )
        .select(
            "file_id",
            "feed",
            "landed_at",
            F.unhex(F.sha2("csv_text", 256)).alias("digest"),
            F.size(F.filter("lines", lambda line, index: (index > 0) & (line != "")))
            .cast("long")
            .alias("data_lines"),
            F.size(F.array_except("declared", "names")).alias("missing_columns"),
            F.size(
                F.filter("names", lambda name: ~F.array_contains("declared", name))
            ).alias("unknown_columns"),
            (
                F.array_intersect("names", "declared")
                != F.array_intersect("declared", "names")
            ).alias("reordered"),
        )
    )
    earliest_files_df = file_stats_df.groupBy("feed", "digest").agg(
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("original")
    )
    return lookup(file_stats_df, earliest_files_df, ["feed", "digest"]).select(
        "file_id",
        "feed",
        "data_lines",
        "missing_columns",
        "unknown_columns",
        "reordered",
        F.nullif("original", "file_id").alias("repeat_of"),
    )


def _split_into_lines(landed_df: DataFrame, exported: bool = False) -> DataFrame:
    """Filter to known feeds and add each file's `lines` array and lowercased `header`."""
    first_line = F.regexp_replace(F.col("lines")[0], r"\A\uFEFF", "")
    lines = (
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1)
        if exported
        else F.split("csv_text", r"\r?\n")
    )
    return (
        landed_df.where(F.col("feed").isin(*(feed.name for feed in BRONZE_FEEDS)))
        .withColumn("lines", lines)
        .withColumn("header", F.translate(first_line, ascii_uppercase, ascii_lowercase))
    )


def _split_into_line_blocks(landed_df: DataFrame, exported: bool) -> DataFrame:
    """Split files into numbered blocks of lines and repartition so that large files are parsed in parallel."""
    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(_LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start, _LINES_PER_BLOCK)
    )
    return (
        _split_into_lines(landed_df, exported)
        .select(
            "file_id", "feed", "header", F.posexplode(blocks).alias("block", "lines")
        )
        .repartition("file_id", "block")
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row.

    The optimizer would otherwise inline it into every downstream filter on its result. A generator
    acts as an optimization barrier, even when it yields a single row.
    """
    return F.explode(F.array(expr))


def _parse_field_sql(text_col: str, data_type: DataType, exported: bool) -> str:
    """Build a SQL expression that parses `text_col` as `data_type`, yielding null if it is empty or invalid."""
    if data_type == STRING:
        return f"""CASE WHEN {text_col} != '' THEN replace({text_col}, '""', '"') END"""
    return parse_value_sql(
        text_col, data_type, EXPORTED_PATTERNS if exported else PLAIN_PATTERNS
    )
