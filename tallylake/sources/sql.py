"""Reference implementation of landed file parsing in DuckDB SQL, used to test the Spark parser."""

from __future__ import annotations

from tallylake.feeds import (
    BRONZE_FEEDS,
    DATE,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    Feed,
)

# Maps each column type to its DuckDB type name and validation regex.
_TYPES = {
    LONG: ("BIGINT", "[+-]?[0-9]+"),
    DOUBLE: ("DOUBLE", "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"),
    DATE: ("DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    TIMESTAMP_NTZ: (
        "TIMESTAMP",
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    ),
    STRING: ("VARCHAR", "(?s).*"),
}

_FILES = r"""(
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines,
           lower(regexp_replace(lines[1], '^\x{FEFF}', '')) AS header
    FROM landed_file
)"""


def _split_fields_sql(line_expr: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*),'
    return f"""
    CASE WHEN regexp_full_match({line_expr} || ',', '({field_pattern})*') THEN [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line_expr} || ',', '{field_pattern}', 1)
    ] END"""


def _validated_lines_sql(feed: Feed) -> str:
    value_exprs, error_exprs = [], []
    for field in feed.schema:
        sql_type, pattern = _TYPES[field.dataType]
        position = f"list_position(names, '{field.name}')"
        text = f"nullif(fields[{position}], '')"
        value = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"
        value_exprs.append(f"{value} AS {field.name}")
        error_exprs.append(
            f"CASE WHEN {text} IS NOT NULL AND {value} IS NULL THEN {position} END"
        )
    return f"""(
    SELECT file_id, line_no, feed, raw_line, {", ".join(value_exprs)},
           coalesce(len(fields) = len(names), false) AS well_shaped,
           CASE WHEN well_shaped THEN names[least({", ".join(error_exprs)})] END AS bad_column,
           CASE WHEN NOT well_shaped THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value' END AS reason
    FROM (
        SELECT *, {_split_fields_sql("raw_line")} AS fields, {_split_fields_sql("nullif(header, '')")} AS names
        FROM (
            SELECT file_id, feed, header, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
            FROM {_FILES} WHERE feed = '{feed.name}'
        )
        WHERE line_no > 1 AND raw_line <> ''
    ))"""


def _audit_sql(feed: Feed) -> str:
    return f"""
    SELECT file_id, feed, len([line FOR line IN lines[2:] IF line <> '']) AS data_lines,
           ({len(feed.columns)} - len(places))::INTEGER AS missing_columns,
           len([name FOR name IN names IF NOT list_contains({feed.columns}, name)])::INTEGER AS unknown_columns,
           places <> list_sort(places) AS reordered,
           nullif(first_value(file_id) OVER (PARTITION BY csv_text ORDER BY landed_at, file_id), file_id) AS repeat_of
    FROM (
        SELECT *, [list_position(names, name) FOR name IN {feed.columns} IF list_contains(names, name)] AS places
        FROM (
            SELECT *, [regexp_replace(name, '^"(.*)"$', '\\1') FOR name IN string_split(header, ',') IF header <> '']
                      AS names
            FROM {_FILES} WHERE feed = '{feed.name}'
        )
    )"""


_VALIDATED_LINES = " UNION ALL BY NAME ".join(map(_validated_lines_sql, BRONZE_FEEDS))

ACCEPTED_LINES = f"""
SELECT * EXCLUDE (raw_line, well_shaped, bad_column, reason, transaction_datetime, transaction_date),
       transaction_datetime, transaction_date
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT file_id, line_no, feed, reason, bad_column, raw_line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

LANDING_AUDIT = " UNION ALL ".join(map(_audit_sql, BRONZE_FEEDS))
