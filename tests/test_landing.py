"""Tests for landed file ingestion. All file contents are synthetic, and some are intentionally malformed."""

import os
from datetime import timezone

from tallylake.feeds import EXTRA_INFO
from tallylake.sources.landing import (
    accepted_lines,
    audit_files,
    parse_lines,
    read_landing_folder,
    rejected_lines,
)
from tests.compare import assert_rows_equal
from tests.samples import at, landed_files


def parse_landed_files(spark, *file_contents):
    lines_df = parse_lines(
        landed_files(
            spark, [(EXTRA_INFO.name, "04-15 10:00", text) for text in file_contents]
        )
    )
    accepted_df = accepted_lines(lines_df, EXTRA_INFO).select(
        "line_no", "purchase_id", "subsidiary"
    )
    return accepted_df, rejected_lines(lines_df).select(
        "line_no", "reason", "bad_column", "raw_line"
    )


def test_valid_lines_map_columns_by_name_and_keep_line_numbers(spark):
    header = '\ufeff"SUBSIDIARY",buyer_id,purchase_id,purchase_id'
    accepted_df, rejected_df = parse_landed_files(
        spark, f'{header}\r\n"a,""b""",x,"-1",y\r\n\r\n pad ,,2,\n"",,,\n"""",,3,'
    )
    assert_rows_equal(
        accepted_df, [(2, -1, 'a,"b"'), (4, 2, " pad "), (5, None, None), (6, 3, '"')]
    )
    assert_rows_equal(rejected_df, [])


def test_malformed_lines_are_rejected_with_reason(spark):
    errors_by_line = {
        "1": ("shape", None),
        ",1,": ("shape", None),
        ',"1': ("shape", None),
        ',"1"2': ("shape", None),
        ", 1": ("value", "purchase_id"),
        ",1.0": ("value", "purchase_id"),
        ",9223372036854775808": ("value", "purchase_id"),
        "2026-04-31 10:00:00,x": ("value", "transaction_datetime"),
        "2026-04-30,1": ("value", "transaction_datetime"),
    }
    accepted_df, rejected_df = parse_landed_files(
        spark, "\n".join(["transaction_datetime,purchase_id", *errors_by_line])
    )
    assert_rows_equal(accepted_df, [])
    assert_rows_equal(
        rejected_df,
        [
            (n, *errors_by_line[line], line)
            for n, line in enumerate(errors_by_line, start=2)
        ],
    )


def test_invalid_header_rejects_all_lines(spark):
    accepted_df, rejected_df = parse_landed_files(
        spark, "\n1", "\ufeff\n2", '"purchase_id\n3', "", "purchase_id"
    )
    assert_rows_equal(accepted_df, [])
    assert_rows_equal(rejected_df, [(2, "shape", None, line) for line in "123"])


def test_large_files_and_long_fields_are_not_truncated(spark):
    long_value = 'x",' * 100_000
    escaped_value = long_value.replace('"', '""')
    lines = [
        "purchase_id,subsidiary",
        *(f"{n},a" for n in range(2, 6001)),
        f'6001,"{escaped_value}"',
    ]
    accepted_df, _ = parse_landed_files(spark, "\n".join(lines))
    assert_rows_equal(
        accepted_df, [*((n, n, "a") for n in range(2, 6001)), (6001, 6001, long_value)]
    )


def test_audit_detects_schema_drift_and_links_duplicates_to_first_delivery(spark):
    drifted_csv = 'subsidiary,"PURCHASE_ID",channel\n\na,1,b\n'
    files = [
        (EXTRA_INFO.name, landed_at, drifted_csv)
        for landed_at in ("04-15 11:00", "04-15 10:00", "04-15 10:00")
    ]
    files += [("purchase", "04-15 09:00", ""), ("other", "04-15 09:00", drifted_csv)]
    assert_rows_equal(
        audit_files(landed_files(spark, files)).drop("feed"),
        [
            (0, 1, 3, 1, True, 1),
            (1, 1, 3, 1, True, None),
            (2, 1, 3, 1, True, 1),
            (3, 0, 12, 0, False, None),
        ],
    )


def test_read_landing_folder_returns_one_row_per_file(spark, tmp_path):
    path = tmp_path / "purchase" / "a.csv"
    path.parent.mkdir()
    path.write_bytes("purchase_status\r\né\n".encode())
    landed_at = at("03-08 02:30")
    os.utime(path, (0, landed_at.replace(tzinfo=timezone.utc).timestamp()))
    landed_df = read_landing_folder(spark, str(tmp_path))
    assert_rows_equal(
        landed_df.drop("file_id"), [("purchase", landed_at, "purchase_status\r\né\n")]
    )
