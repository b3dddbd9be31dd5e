"""Lossless export, strict import and schema inference for feeds stored as CSV files with a header.

Quoting follows RFC 4180, whitespace is preserved and an empty field represents null. For files that may
be malformed, use `landing`, which validates each line independently.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.feeds import (
    BRONZE_FEEDS,
    DOUBLE,
    TIMESTAMP_NTZ,
    STRING,
    Bronze,
    Feed,
    build_schema,
)
from tallylake.operators.joins import concat
from tallylake.session import run_concurrently
from tallylake.sources import files
from tallylake.sources.csv_records import find_misquoted_files, read_records
from tallylake.sources.values import (
    EXPORTED_PATTERNS,
    parse_value_sql,
    plain_decimal,
    has_valid_quoting,
)

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reading a file with multiline values in parallel requires a shuffle. That is only worthwhile for files
# larger than a few splits, and exported files stay below that size.
_MIN_SPLITS_FOR_SHUFFLE = 4
_ROWS_PER_FILE = 1_000_000

_DELIMITERS = (",", ";", "\t", "|")
_DETECTED_TYPES = {
    dtype.simpleString().removesuffix("_ntz"): dtype for dtype in EXPORTED_PATTERNS
}


@dataclass(frozen=True)
class CsvHints:
    """Caller-provided hints that make a set of CSV files cheaper to read.

    `single_line` declares that no value contains a line break, which skips scanning large files for one.
    `same_header` skips opening each file to read its header; a mismatched header fails the job.
    """

    single_line: bool = False
    same_header: bool = False


NO_HINTS = CsvHints()


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV export at `path`. All values round-trip, except that empty strings read back as null."""
    files.require_replaceable(rows.sparkSession, path)
    formatters = {
        TIMESTAMP_NTZ: lambda column: column.cast("string"),
        DOUBLE: plain_decimal,
    }
    string_cols = {
        field.name: formatters[field.dataType](F.col(field.name))
        for field in rows.schema
        if field.dataType in formatters
    }
    writer = rows.withColumns(string_cols).write.options(
        **_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path)


def export_bronze(bronze: Bronze, output_dir: str) -> None:
    """Export each feed as CSV to `<output_dir>/<feed name>`, overwriting any previous export."""
    writes = [
        partial(write_csv, df.select(*feed.columns), f"{output_dir}/{feed.name}")
        for feed, df in bronze.by_feed()
    ]
    run_concurrently(bronze.purchases.sparkSession, writes)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, hints: CsvHints = NO_HINTS
) -> DataFrame:
    """Read a CSV file or directory, matching `schema` columns to each file's header case-insensitively.

    Extra columns are dropped. A missing column or an unparseable value fails the job.
    """
    files_by_header = _group_files_by_header(spark, path, hints)
    for header, uris in files_by_header.items():
        if missing := [
            name
            for name in schema.names
            if name.lower() not in _parse_column_names(header.lower(), ",")
        ]:
            raise ValueError(f"the header of {uris[0]} lacks {', '.join(missing)}")
    return _cast_to_schema(
        concat(_read_text_columns(spark, files_by_header, schema.names, ",", hints)),
        schema,
    )


def read_csv_bronze(
    spark: SparkSession, input_dir: str, hints: CsvHints = NO_HINTS
) -> Bronze:
    """Read the three bronze feeds, each from the directory `<feed name>` or the file `<feed name>.csv`."""

    def read_feed_csv(feed: Feed) -> DataFrame:
        for path in (f"{input_dir}/{feed.name}", f"{input_dir}/{feed.name}.csv"):
            if files.exists(spark, path):
                return read_csv(spark, path, feed.schema, hints)
        raise FileNotFoundError(f"{input_dir} holds no {feed.name} feed")

    return Bronze(
        *run_concurrently(
            spark, [partial(read_feed_csv, feed) for feed in BRONZE_FEEDS]
        )
    )


def scan_csv(spark: SparkSession, path: str, hints: CsvHints = NO_HINTS) -> DataFrame:
    """Read CSV files, inferring column names and types in the same way as `describe_csv`."""
    names, raw_df = _read_untyped(spark, path, hints)
    dtypes = {
        row.column_name: _DETECTED_TYPES.get(row.inferred_type, STRING)
        for row in _describe(names, raw_df).collect()
    }
    return _cast_to_schema(raw_df, build_schema(**dtypes))


def describe_csv(
    spark: SparkSession, path: str, hints: CsvHints = NO_HINTS
) -> DataFrame:
    """Return one row per CSV column with its name, position, inferred type and count of non-empty values.

    The delimiter is the most frequent candidate in the first header. Columns are matched by each file's header.
    The type is the first of bigint, double, date and timestamp that fits every value, falling back to string.
    """
    return _describe(*_read_untyped(spark, path, hints))


def _read_untyped(
    spark: SparkSession, path: str, hints: CsvHints
) -> tuple[list[str], DataFrame]:
    files_by_header = _group_files_by_header(spark, path, hints)
    delimiter = max(_DELIMITERS, key=next(iter(files_by_header)).count)
    names: dict[str, str] = {}
    for header in files_by_header:
        for name in _parse_column_names(header, delimiter):
            names.setdefault(name.lower(), name)
    return list(names.values()), concat(
        _read_text_columns(spark, files_by_header, list(names), delimiter, hints)
    )


def _describe(names: Sequence[str], raw_df: DataFrame) -> DataFrame:
    def describe_column(index: int, raw_col: str) -> Column:
        non_null_count = F.count(raw_col)
        type_candidates = (
            F.when(
                (non_null_count > 0)
                & (
                    F.count(F.expr(parse_value_sql(raw_col, dtype, EXPORTED_PATTERNS)))
                    == non_null_count
                ),
                type_name,
            )
            for type_name, dtype in _DETECTED_TYPES.items()
        )
        return F.struct(
            F.lit(names[index]).alias("column_name"),
            F.lit(index + 1).alias("column_no"),
            F.coalesce(*type_candidates, F.lit("string")).alias("inferred_type"),
            non_null_count.alias("filled_rows"),
        )

    column_stats = F.array(
        *(
            describe_column(index, raw_col)
            for index, raw_col in enumerate(raw_df.columns)
        )
    )
    return raw_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each string column to its type in `schema`, failing on unparseable values.

    Values pass through a generator expression so that no downstream filter or projection can skip validation.
    """
    cast_exprs = []
    for raw_col, field in zip(raw_df.columns, schema, strict=True):
        escaped_name = re.sub(r"['\\]", r"\\\g<0>", field.name)
        parse_expr = parse_value_sql(raw_col, field.dataType, EXPORTED_PATTERNS)
        error_expr = f"raise_error('unreadable {escaped_name}: ' || {raw_col})"
        cast_exprs.append(
            f"CASE WHEN {raw_col} IS NOT NULL THEN coalesce({parse_expr}, {error_expr}) END"
        )
    return raw_df.selectExpr(f"inline(array(struct({', '.join(cast_exprs)})))").toDF(
        *schema.names
    )


def _read_text_columns(
    spark: SparkSession,
    files_by_header: dict[str, list[str]],
    names: Sequence[str],
    delimiter: str,
    hints: CsvHints,
) -> Iterator[DataFrame]:
    """Yield one DataFrame per header and read strategy, with the requested columns as `text_0`, `text_1`, etc."""
    for header, uris in files_by_header.items():
        header_names = _parse_column_names(header.lower(), delimiter)
        cols_by_name = {
            name: F.col(f"field_{index}") for index, name in enumerate(header_names)
        }
        projection = [
            cols_by_name.get(name.lower(), F.lit(None).cast(STRING)).alias(
                f"text_{index}"
            )
            for index, name in enumerate(names)
        ]
        # If Spark auto-detects the line separator, it also rewrites that separator inside values.
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        fields = [f"field_{index}" for index in range(len(header_names))]
        single_line_uris, multiline_uris = (
            (set(uris), set())
            if hints.single_line
            else _find_splittable_files(spark, uris, delimiter, line_sep)
        )
        multiline_uris = {
            uri
            for uri in multiline_uris
            if not hints.same_header or _read_header(spark, uri) == header
        }
        if multiline_uris:
            df = read_records(
                _read_lines(spark, multiline_uris, line_sep),
                delimiter,
                line_sep,
                len(header_names),
            )
            yield df.toDF(*fields).select(*projection)
        for selected_uris, use_multiline in [
            (single_line_uris, False),
            (set(uris) - single_line_uris - multiline_uris, True),
        ]:
            if selected_uris:
                reader = spark.read.options(
                    **_DIALECT, mode="FAILFAST", enforceSchema=not hints.same_header
                )
                reader = reader.options(
                    sep=delimiter, lineSep=line_sep, multiLine=use_multiline
                )
                df = reader.csv(
                    sorted(map(_as_literal_path, selected_uris)),
                    build_schema(**dict.fromkeys(header_names, STRING)),
                )
                yield df.toDF(*fields).select(*projection)


def _parse_column_names(header: str, delimiter: str) -> list[str]:
    """Parse column names from a header, replacing empty or duplicate names with `_column_<index>`."""
    names: dict[str, str] = {}
    for index, name in enumerate(next(csv.reader([header], delimiter=delimiter))):
        unique_name = name if name and name.lower() not in names else f"_column_{index}"
        names[unique_name.lower()] = unique_name
    return list(names.values())


def _group_files_by_header(
    spark: SparkSession, path: str, hints: CsvHints
) -> dict[str, list[str]]:
    """Group the files that Spark lists at `path` by header line, skipping empty files."""
    uris = sorted(spark.read.text(path).inputFiles())
    readers = [partial(_read_header, spark, uri) for uri in uris]
    if hints.same_header:
        headers = [next((header for read in readers if (header := read())), "")] * len(
            uris
        )
    else:
        headers = run_concurrently(spark, readers)
    files_by_header = defaultdict(list)
    for uri, header in zip(uris, headers, strict=True):
        if header:
            files_by_header[header].append(uri)
    if not files_by_header:
        raise ValueError(f"{path} holds no file with a header")
    return files_by_header


def _read_header(spark: SparkSession, uri: str) -> str:
    return files.read_first_line(spark, unquote(uri))


def _find_splittable_files(
    spark: SparkSession, uris: list[str], delimiter: str, line_sep: str
) -> tuple[set[str], set[str]]:
    """Return the files to split across tasks: those with one record per line, and those needing quote-aware parsing.

    Only files larger than one split are scanned, each by multiple tasks.
    """
    file_sizes = run_concurrently(
        spark, [partial(files.size_of, spark, unquote(uri)) for uri in uris]
    )
    split_bytes = files.estimate_split_bytes(spark, sum(file_sizes))
    large_file_sizes = {
        uri: size
        for uri, size in zip(uris, file_sizes, strict=True)
        if size > split_bytes
    }
    if not large_file_sizes:
        return set(), set()

    def collect_uris(paths_df: DataFrame) -> set[str]:
        paths = {urlparse(file).path for (file,) in paths_df.collect()}
        return {uri for uri in large_file_sizes if urlparse(uri).path in paths}

    line = F.col("value")
    is_partial = line.contains('"') & ~has_valid_quoting(line, delimiter)
    # Spark drops whitespace-only lines, but only when it splits a file.
    is_blank = (F.ascii(line) <= ord(" ")) & line.rlike(r"\A[\x00- ]++\z")
    multiline_uris = collect_uris(
        _read_lines(spark, large_file_sizes, line_sep)
        .where(is_partial | is_blank)
        .select("_metadata.file_path")
        .distinct()
    )
    max_split_bytes = files.setting_in_bytes(spark, files.MAX_PARTITION_BYTES_SETTING)
    shuffle_uris = {
        uri
        for uri in multiline_uris
        if large_file_sizes[uri] > _MIN_SPLITS_FOR_SHUFFLE * max_split_bytes
    }
    if shuffle_uris := {
        uri for uri in shuffle_uris if not files.is_compressed(spark, unquote(uri))
    }:
        shuffle_uris -= collect_uris(
            find_misquoted_files(_read_lines(spark, shuffle_uris, line_sep), delimiter)
        )
    return set(large_file_sizes) - multiline_uris, shuffle_uris


def _read_lines(spark: SparkSession, uris: Iterable[str], line_sep: str) -> DataFrame:
    return spark.read.text(sorted(map(_as_literal_path, uris)), lineSep=line_sep)


def _as_literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
