"""Strict formats for CSV values. Spark's built-in parsers would also accept `2026-03` or `12d`."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallylake.feeds import DATE, DOUBLE, LONG, TIMESTAMP_NTZ

# Value formats delivered by the source systems.
PLAIN_PATTERNS = {
    LONG: r"[+-]?\d+",
    DOUBLE: r"[+-]?(\d+\.?\d*|\.\d+)",
    DATE: r"\d{4}-\d\d-\d\d",
    TIMESTAMP_NTZ: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
# Value formats used in exports, narrowest type first.
EXPORTED_PATTERNS = {
    LONG: PLAIN_PATTERNS[LONG],
    DOUBLE: rf"{PLAIN_PATTERNS[DOUBLE]}([eE][+-]?\d+)?|NaN|-?Infinity",
    DATE: r"(\d{4}|[+-]\d{4,})-\d\d-\d\d",
    TIMESTAMP_NTZ: r"(\d{4}|[+-]\d{4,})-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def has_valid_quoting(record: Column, delimiter: str = ",") -> Column:
    """Check whether every field in a record is either enclosed in quotes or contains no quotes."""
    field_pattern = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^"{delimiter}]*+)'
    return record.rlike(rf"\A{field_pattern}(?:[{delimiter}]{field_pattern})*+\z")


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is invalid."""
    field_pattern = (
        rf'"?((?<="){QUOTED_CONTENT_PATTERN}|[^"{delimiter}]*+)"?[{delimiter}]'
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    unquoted_fields = F.split(record, re.escape(delimiter))
    return F.when(~record.contains('"'), unquoted_fields).when(
        has_valid_quoting(record, delimiter), quoted_fields
    )


def parse_value_sql(
    column: str, data_type: DataType, patterns: Mapping[DataType, str]
) -> str:
    """Build SQL that parses a string column as `data_type`, yielding null for invalid values."""
    cast = f"try_cast({column} AS {data_type.simpleString()})"
    return (
        rf"CASE WHEN {column} RLIKE r'\A(?:{patterns[data_type]})\z' THEN {cast} END"
        if data_type in patterns
        else cast
    )


def plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, reusing Spark's digits so the value round-trips exactly."""
    text = number.cast("string")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), F.lit("0"))
    large = F.concat(
        F.left(padded, decimal_pos), F.lit("."), F.substr(padded, decimal_pos + 1)
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    fixed_point = F.concat(
        F.when(number < 0, "-").otherwise(""),
        F.when(decimal_pos > 0, large).otherwise(small),
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)
