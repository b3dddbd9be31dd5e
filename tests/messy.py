"""Generators for small, adversarial test datasets. All data is synthetic.

Values are sampled from low-cardinality domains so that ties, duplicates, nulls and boundary cases are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallylake.feeds import (
    BRONZE_FEEDS,
    COST,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    STATUSES,
    SUBSIDIARIES,
    STRING,
    Feed,
    build_schema,
)
from tallylake.sources.tables import (
    EXPORT_SCHEMA,
    LANDED_FILE_SCHEMA,
    PRODUCER_RANGE_SCHEMA,
)
from tests.samples import create_arrow_table

SCHEMAS = {feed.name: feed.schema for feed in (*BRONZE_FEEDS, COST)} | {
    "purchase_export": EXPORT_SCHEMA,
    "producer_range": PRODUCER_RANGE_SCHEMA,
    "landed_file": LANDED_FILE_SCHEMA,
    "events": build_schema(
        event_id=LONG,
        ts=TIMESTAMP_NTZ,
        user_id=LONG,
        event_type=STRING,
        value=DOUBLE,
        props=STRING,
    ),
}

# Synthetic strings chosen to exercise parsing and encoding edge cases.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "cancelada",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "\xe9",
    "e\u0301",
    "\U0001f600",
]
_MALFORMED_FIELDS = [
    '"open',
    "1,5",
    '"1,5"',
    " 7",
    "1e3",
    "2026-02-30",
    "2026-04-15 24:00:00",
    "9" * 20,
    '"a"b',
    "7\r",
]

_DAYS = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 1, 8),
    date(2026, 3, 31),
    date(2026, 4, 1),
]
_DAYS += [
    date(2026, 2, 22) + timedelta(n) for n in (0, 2, 4, 5, 6, 7, 9, 10, 14, 22, 25, 29)
]
# Seconds since midnight: around the scheduled gold run, an hour apart, and inside the DST gap.
_SECONDS_OF_DAY = [
    0,
    2.5 * 3600,
    9 * 3600 - 0.000001,
    9 * 3600,
    10 * 3600,
    11 * 3600 + 0.5,
    86340,
]
_HOT_ID = 2**40


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to `folder`. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    """Generate skewed tables in which one hot key accounts for about a third of each feed."""
    rng = random.Random(seed)

    def generate_rows(name: str, count: int) -> list[dict]:
        rows = [_generate_row(rng, SCHEMAS[name].names) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    tables = {
        name: generate_rows(name, size)
        for name in (*(feed.name for feed in (*BRONZE_FEEDS, COST)), "events")
    }
    tables["purchase_export"] = [
        row | {"purchase_id": n}
        for n, row in enumerate(generate_rows("purchase_export", size))
    ]
    bounds = [(1, 2), (2, 3), (5, 5), (9, 7), (-(2**63), -1), (12, 2**63 - 1)]
    tables["producer_range"] = [
        {"producer_id": n, "first_product_id": first, "last_product_id": last}
        for n, (first, last) in enumerate(bounds)
    ]
    csv_files = [
        (feed.name, _generate_malformed_csv(rng, feed))
        for feed in BRONZE_FEEDS
        for _ in range(20)
    ]
    csv_files += [
        *rng.choices(csv_files, k=8),
        ("purchase", ""),
        ("purchase", "\n1\n"),
        ("Purchase", csv_files[0][1]),
    ]
    tables["landed_file"] = [
        {
            "file_id": n,
            "feed": feed,
            "landed_at": datetime(2026, 4, 15, rng.randrange(9), 30),
            "csv_text": text,
        }
        for n, (feed, text) in enumerate(csv_files)
    ]
    return tables


def _generate_row(rng: random.Random, columns: list[str]) -> dict:
    use_hot_key = rng.random() < 0.4

    def generate_value(column: str) -> object:
        if column in ("purchase_id", "prod_item_id"):
            return _HOT_ID if use_hot_key else rng.randrange(150)
        if column.endswith("_partition"):
            return (
                202602
                if use_hot_key or rng.random() < 0.6
                else rng.choice([202601, 202603, 1, -5])
            )
        if column in ("transaction_datetime", "ts"):
            return datetime.combine(rng.choice(_DAYS), time()) + timedelta(
                seconds=rng.choice(_SECONDS_OF_DAY)
            )
        if column.endswith("_date"):
            return (
                None
                if column == "release_date" and rng.random() < 0.3
                else rng.choice(_DAYS)
            )
        if column.endswith("value"):
            return rng.choice(
                [0.0, -10.0, 0.1 + 0.2, 10.0, 10.0, 20.0, 59.9] * 8 + [12_345_678.9]
            )
        if column == "item_quantity":
            return rng.choice([-1, 0, 1, 1, 2, 6, 999])
        if column.endswith("_id"):
            return rng.randrange(-1, 14)
        valid_values = SUBSIDIARIES if column == "subsidiary" else STATUSES
        return rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.2 else valid_values)

    return {
        column: None if rng.random() < 0.07 else generate_value(column)
        for column in columns
    }


def _generate_malformed_csv(rng: random.Random, feed: Feed) -> str:
    """Generate CSV text for a landed file with schema drift and deliberately corrupted lines."""
    columns = list(feed.columns)
    if rng.random() < 0.5:
        columns = [
            *rng.sample(columns, len(columns) - 1),
            rng.choice(["channel", columns[0]]),
        ]
    header = [rng.choice([name, name.upper(), f'"{name}"']) for name in columns]
    lines = [rng.choice(["", "", "", "\ufeff", "\ufeff", '"']) + ",".join(header)]
    for _ in range(rng.randrange(12)):
        row = _generate_row(rng, columns)
        fields = ["" if row[name] is None else str(row[name]) for name in columns]
        fields = [
            '"' + field.replace('"', '""') + '"' if rng.random() < 0.4 else field
            for field in fields
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
        lines += [",".join(fields)] + [""] * (rng.random() < 0.1)
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
