"""Tests for CSV export, import and schema inference. Malformed files are synthetic test data."""

import gzip
import math
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallylake.feeds import DOUBLE, LONG, TIMESTAMP_NTZ, PURCHASE, STRING, build_schema
from tallylake.sources.csv_feeds import (
    CsvHints,
    describe_csv,
    export_bronze,
    read_csv,
    read_csv_bronze,
    scan_csv,
    write_csv,
)
from tallylake.sources.landing import accepted_lines, parse_lines, read_landing_folder
from tallylake.sources.tables import read_bronze
from tests.compare import assert_rows_equal
from tests.samples import at, day, create_df, purchase

SCHEMA = build_schema(id=LONG, note=STRING)


def write_csv_folder(folder, *contents, name="part"):
    for index, content in enumerate(contents):
        (folder / f"{name}-{index}.csv").write_text(content, newline="")
    return str(folder)


def get_max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_export_overwrites_previous_output_and_round_trips(
    spark, request, tmp_path, small_dir, folder
):
    bronze = read_bronze(spark, request.getfixturevalue(folder))
    export_bronze(read_bronze(spark, small_dir), str(tmp_path))
    export_bronze(bronze, str(tmp_path))
    for source_df, loaded_df in zip(
        bronze, read_csv_bronze(spark, str(tmp_path)), strict=True
    ):
        assert_rows_equal(loaded_df, source_df.replace("", None))


def test_special_characters_round_trip_in_first_and_last_columns(spark, tmp_path):
    characters = '",\\\r\n\t #a\0\ufeff\u2028'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    df = create_df(
        spark,
        "first string, last string",
        [(value, value) for value in (*values, None)],
    )
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), df)


def test_timestamps_include_fractional_seconds_only_when_nonzero(spark, tmp_path):
    values = [(at("03-08 02:30"), 174.0), (at("03-08 02:30:00.25"), None)]
    df = create_df(spark, build_schema(at=TIMESTAMP_NTZ, amount=DOUBLE), values)
    write_csv(df.coalesce(1), str(tmp_path))
    assert (
        next(tmp_path.glob("*.csv")).read_text()
        == "at,amount\n2026-03-08 02:30:00,174.0\n2026-03-08 02:30:00.25,\n"
    )


@pytest.mark.parametrize("single_line", [True, False])
def test_columns_are_mapped_by_each_file_header(
    spark, tmp_path, configure, single_line
):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    contents = [
        '\ufeffNOTE,channel,"id"\r\n7,web,1\r\n',
        "id,note\n" + "2,8\n" * 30,
        ",note,id,id\n0,9,3,x",
    ]
    contents += ["id,note\n", ""]
    df = read_csv(
        spark,
        write_csv_folder(tmp_path, *contents, name="100% [final]"),
        SCHEMA,
        CsvHints(single_line),
    )
    assert_rows_equal(df, [(1, "7"), *[(2, "8")] * 30, (3, "9")])


def test_embedded_newlines_are_preserved_in_crlf_file(spark, tmp_path):
    folder = write_csv_folder(
        tmp_path, 'id,note\r\n1,"a\r\nb\nc"\r\n2,d\r\n', "id,note\n3,e\n"
    )
    assert_rows_equal(
        read_csv(spark, folder, SCHEMA), [(1, "a\r\nb\nc"), (2, "d"), (3, "e")]
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks note"):
        read_csv(spark, write_csv_folder(tmp_path, "id\n1\n"), SCHEMA)


@pytest.mark.parametrize(
    "texts",
    [["id,note\n1\n"], ["id,note\n1,a,b\n"], ["id,note\n1,2\n", "note,id\n3,4\n"]],
)
def test_read_fails_on_wrong_field_count_or_incorrect_header_hint(
    spark, tmp_path, texts
):
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(
            spark,
            write_csv_folder(tmp_path, *texts),
            SCHEMA,
            CsvHints(same_header=True),
        ).collect()


def test_schema_inference_uses_all_values_in_all_files(spark, tmp_path):
    header = "id;price;huge;day;at;almost;blank\n"
    folder = write_csv_folder(
        tmp_path,
        header + "1;2;1;2026-01-31;2026-01-31;2026-01-31;\n",
        header + "-7;2.5;100000000000000000000;;2026-01-31 10:00:00;2026-02-30;\n",
    )
    df = scan_csv(spark, folder)
    assert (
        " ".join(dtype for _, dtype in df.dtypes)
        == "bigint double double date timestamp_ntz string string"
    )
    assert_rows_equal(
        df,
        [
            (1, 2.0, 1.0, day("01-31"), at("01-31 00:00"), "2026-01-31", None),
            (-7, 2.5, 1e20, None, at("01-31 10:00"), "2026-02-30", None),
        ],
    )


def test_schema_inference_uses_only_supported_types_and_maps_reordered_headers(
    spark, tmp_path
):
    contents = (
        "id,flag,code,Month\n1,true,12D,2026-03\n",
        "month,code,flag,id,new\n,7f,false,2,.5\n",
    )
    folder = write_csv_folder(tmp_path, *contents)
    expected_columns = [
        ("id", 1, "bigint", 2),
        ("flag", 2, "string", 2),
        ("code", 3, "string", 2),
        ("Month", 4, "string", 1),
    ]
    assert_rows_equal(
        describe_csv(spark, folder), [*expected_columns, ("new", 5, "double", 1)]
    )
    assert_rows_equal(
        scan_csv(spark, folder),
        [(1, "true", "12D", "2026-03", None), (2, "false", "7f", None, 0.5)],
    )


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        (LONG, "x"),
        (LONG, "1.0"),
        (LONG, " 1"),
        (DOUBLE, "7f"),
        (TIMESTAMP_NTZ, "2026"),
        (TIMESTAMP_NTZ, "12:30"),
    ],
)
def test_read_fails_on_invalid_value_in_unselected_column(spark, tmp_path, kind, text):
    df = read_csv(
        spark,
        write_csv_folder(tmp_path, f"value,note\n{text},a\n"),
        build_schema(value=kind, note=STRING),
    )
    with pytest.raises(SparkRuntimeException, match=f"unreadable value: {text}"):
        df.select("note").collect()


def test_exported_amounts_avoid_scientific_notation_and_pass_landing_validation(
    spark, tmp_path
):
    amounts = [
        12345678.9,
        -1e7,
        1.5e22,
        0.0001,
        -1.25e-9,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        100.0,
    ]
    events_df = create_df(
        spark,
        PURCHASE.schema,
        [purchase(n, total=amount) for n, amount in enumerate([*amounts, math.inf])],
    )
    write_csv(events_df, str(tmp_path / "purchase"))
    loaded_df = accepted_lines(
        parse_lines(read_landing_folder(spark, str(tmp_path))), PURCHASE
    ).orderBy("purchase_id")
    assert [row.purchase_total_value for row in loaded_df.collect()] == amounts
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "purchase"), PURCHASE.schema), events_df
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ['a,"b"\r\0', "two\r\nlines"])
def test_large_file_is_split_even_with_multiline_values(
    spark, tmp_path, tiny_splits, ending, note
):
    escaped_note = note.replace('"', '""')
    lines = [
        "﻿id,note",
        *(f"{n},plain" for n in range(500)),
        f'500,"{escaped_note}"',
        "",
    ]
    df = read_csv(spark, write_csv_folder(tmp_path, ending.join(lines)), SCHEMA)
    assert get_max_partition_rows(df) < 250
    assert_rows_equal(df, [*((n, "plain") for n in range(500)), (500, note)])


@pytest.mark.parametrize(
    ("note", "shared"), [("one line", True), ("two\nlines", False)]
)
def test_file_within_max_partition_bytes_is_split_only_if_no_shuffle_is_needed(
    spark, tmp_path, configure, note, shared
):
    configure({"spark.sql.files.openCostInBytes": "100"})
    lines = ["id,note", *(f"{n},plain" for n in range(500)), f'500,"{note}"']
    df = read_csv(spark, write_csv_folder(tmp_path, "\n".join(lines)), SCHEMA)
    assert (get_max_partition_rows(df) < 250) == shared
    assert_rows_equal(df, [*((n, "plain") for n in range(500)), (500, note)])


@pytest.mark.parametrize(
    ("delimiter", "ending"), [(",", "\n"), ("|", "\r\n"), ("\t", "\n")]
)
def test_quoted_values_can_span_splits_and_contain_embedded_records(
    spark, tmp_path, tiny_splits, delimiter, ending
):
    header = f"id{delimiter}note"
    notes = ["".join(chars) for chars in product(f'"{delimiter}\\\r\n é', repeat=3)]
    notes += [
        ending.join(["", header, *[f'7{delimiter}""', "", f"8{delimiter}x"] * 100]),
        "",
    ]
    records = [
        delimiter.join([str(n), '"' + note.replace('"', '""') + '"'])
        for n, note in enumerate(notes)
    ]
    content = ending.join(["", header, *records[:100], "", *records[100:]])
    df = scan_csv(
        spark,
        write_csv_folder(tmp_path, content, content + ending, name="100% [final]"),
    )
    assert get_max_partition_rows(df) < len(notes)
    assert_rows_equal(df, [(n, note or None) for n, note in enumerate(notes)] * 2)


@pytest.mark.parametrize(
    "odd", ['1,5" disk\n2,b\n3,8" disk\n', '1,"two\nlines"\n2,"never closed\n']
)
def test_malformed_quotes_parse_consistently_across_split_sizes(
    spark, request, tmp_path, odd
):
    folder = write_csv_folder(tmp_path, "id,note\n" + "0,plain\n" * 200 + odd)
    expected = [tuple(row) for row in read_csv(spark, folder, SCHEMA).collect()]
    request.getfixturevalue("tiny_splits")
    assert_rows_equal(read_csv(spark, folder, SCHEMA), expected)


def test_read_fails_on_wrong_field_count_in_large_file(spark, tmp_path, tiny_splits):
    folder = write_csv_folder(
        tmp_path, "id,note\n" + '0,"two\nlines"\n' * 200 + "1,a,b\n"
    )
    with pytest.raises(SparkRuntimeException, match="expected 2 fields: 1,a,b"):
        read_csv(spark, folder, SCHEMA).count()


def test_compressed_file_columns_are_mapped_by_header(spark, tmp_path):
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"note,id\na,1\n"))
    assert_rows_equal(
        read_csv(spark, write_csv_folder(tmp_path, "id,note\n2,b\n"), SCHEMA),
        [(1, "a"), (2, "b")],
    )


def test_column_names_can_contain_quotes_and_backslashes(spark, tmp_path):
    df = scan_csv(spark, write_csv_folder(tmp_path, "buyer's id,note\\\n1,a\n"))
    assert df.columns == ["buyer's id", "note\\"]
    assert [tuple(row) for row in df.collect()] == [(1, "a")]
