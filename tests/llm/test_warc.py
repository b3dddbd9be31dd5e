"""Tests for WARC archives: exact write/read round trips, and records derived from hand-built responses.

The corrupt records and payloads in this file are synthetic.
"""

import base64
import gzip
import hashlib
import json
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from tallylake.llm.derivatives import derive_records
from tallylake.llm.warc import (
    get_header_field,
    build_header,
    read_archives,
    write_archives,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import table

PAGE_HTML = '<title>Caf&eacute;</title><meta name="author" content="Kim"><p>Olá <a href="/a?x=1&amp;y">mundo</a><p>fim'


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(name, payload, *http_headers, kind="response", stated=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "warc-target-uri": f"https://example.org/{name}",
        "WARC-Payload-Digest": stated or sha1(payload),
        "Content-Length": len(block),
    }
    return (
        "\r\n".join(
            ["WARC/1.0", *(f"{key}: {value}" for key, value in fields.items())]
        ),
        block,
    )


def create_records_df(spark, rows):
    return table(spark, {"head": pa.string(), "block": pa.binary()}, rows)


def parse_header_fields(row):
    return dict(line.split(": ", 1) for line in row["head"].split("\r\n")[1:])


def test_round_trip_preserves_arbitrary_blocks(spark, tmp_path):
    nested_record = response("inner", b"x")
    payloads = [
        b"",
        b"\r\n",
        b"\r\n\r\n",
        b"a\r\n\r",
        b"\r\n\r\n\r\n",
        bytes(range(256)) * 20_000,
        nested_record[0].encode(),
    ]
    rows = [response(n, payload) for n, payload in enumerate(payloads)]
    rows += [
        ("WARC/1.1\r\nContent-Length: 0", b""),
        ("WARC/1.1\r\nContent-Length: 3", b"\r\nx"),
    ]
    for num_partitions in (1, 30):
        write_archives(
            create_records_df(spark, [*rows, (None, b"left out")]).repartition(
                num_partitions
            ),
            f"{tmp_path}/{num_partitions}",
        )
        assert_rows_equal(
            read_archives(spark, f"{tmp_path}/{num_partitions}").drop("archive"),
            [(*row, False) for row in rows],
        )


def test_reads_gzip_members_and_flags_corrupt_records(spark, tmp_path):
    valid_record = response("good", b"whole")
    truncated_record = response("cut", b"never finished")
    valid_bytes = b"%s\r\n\r\n%s\r\n\r\n" % (valid_record[0].encode(), valid_record[1])
    members = [
        b"junk\r\n\r\n",
        valid_bytes,
        truncated_record[0].encode() + b"\r\n\r\nHTTP",
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    result_df = read_archives(spark, str(tmp_path)).drop("archive")
    assert_rows_equal(
        result_df,
        [
            (None, b"junk", True),
            (*valid_record, False),
            (truncated_record[0], b"HTTP", True),
        ],
    )


def test_derived_records_reference_source_response(spark, tmp_path):
    source = response(
        "page",
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    derived_df = derive_records(create_records_df(spark, [source]))
    text_record, metadata_record = sorted(
        derived_df.collect(), key=lambda row: row.record_type
    )
    for row, record_type in [
        (text_record, "conversion"),
        (metadata_record, "metadata"),
    ]:
        assert parse_header_fields(row).items() >= {
            ("WARC-Type", record_type),
            ("WARC-Record-ID", row.record_id),
            ("WARC-Refers-To", "<urn:test:page>"),
            ("WARC-Target-URI", "https://example.org/page"),
            ("WARC-Date", "2020-02-03T04:05:06Z"),
            ("WARC-Source-Payload-Digest", sha1(PAGE_HTML.encode())),
            ("WARC-Block-Digest", sha1(row.block)),
            ("Content-Length", str(len(row.block))),
        }
    assert (
        parse_header_fields(metadata_record)["WARC-Concurrent-To"]
        == text_record.record_id
        != metadata_record.record_id
    )
    assert text_record.block.decode() == "Olá mundo\nfim"

    metadata = json.loads(metadata_record.block)
    assert [
        "{name}: {value}".format(**header) for header in metadata["warc_headers"]
    ] == source[0].split("\r\n")[1:]
    assert [header["value"] for header in metadata["http_headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert (metadata["status"], metadata["title"], metadata["links"]) == (
        200,
        "Café",
        ["/a?x=1&y"],
    )
    assert metadata["metas"] == [{"name": "author", "value": "Kim"}]
    assert (
        metadata["block_digest"] == {"computed": sha1(source[1])}
        and metadata["payload_digest"]["holds"]
    )

    write_archives(derived_df, f"{tmp_path}/derived")
    assert_rows_equal(
        read_archives(spark, f"{tmp_path}/derived").select("head", "block"),
        derived_df.select("head", "block"),
    )


def test_derive_records_handles_encodings_and_edge_case_rows(spark):
    gzipped = gzip.compress("<p>zipped é".encode())
    chunked = b"5\r\n%s\r\n%x;ext\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    rows = [
        response(
            "chunked", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        response(
            "bare", zlib.compress(b"<p>bare", wbits=-15), "Content-Encoding: deflate"
        ),
        response(
            "latin",
            "<b>é".encode("latin-1"),
            "Content-Type: text/plain; charset=ISO-8859-1",
        ),
        response("meta", "<meta charset=cp1251>да".encode("cp1251")),
        response("unknown", b"a\xff", "Content-Type: text/html; charset=base64"),
        response("long", b"<p>word" * 200_000),
        *[response("empty", b"")] * 2,
        response(
            "image",
            b"\x89PNG",
            "Content-Type: image/png",
            stated=sha1(b"something else"),
        ),
        response("broken", b"not gzip", "Content-Encoding: gzip"),
        response("bomb", gzip.compress(bytes(2000)), "Content-Encoding: gzip"),
        response("request", b"", kind="request"),
        ("WARC/1.1\r\nWARC-Type: response", None),
        (None, b"no head"),
    ]
    derived_df = derive_records(create_records_df(spark, rows), max_inflated_bytes=1000)
    result_df = derived_df.select(
        "record_type",
        F.regexp_extract("refers_to", r"(\w+)>", 1),
        F.col("block").cast("string"),
    )
    expected_texts = {
        "chunked": "zipped é",
        "bare": "bare",
        "latin": "<b>é",
        "meta": "да",
        "unknown": "a\ufffd",
        None: "",
    }
    expected_texts = [
        *expected_texts.items(),
        ("long", "\n".join(["word"] * 200_000)),
        ("empty", ""),
        ("empty", ""),
    ]
    assert_rows_equal(
        [row[1:] for row in collect_rows(result_df) if row[0] == "conversion"],
        expected_texts,
    )
    metadata_by_name = {
        name: json.loads(content)
        for record_type, name, content in collect_rows(result_df)
        if record_type == "metadata"
    }
    assert metadata_by_name.keys() == {"image", "broken", "bomb", *dict(expected_texts)}
    assert {
        name for name in metadata_by_name if "problem" in metadata_by_name[name]
    } == {"broken", "bomb"}
    assert metadata_by_name["image"]["payload_digest"]["holds"] is False
    assert derive_records(create_records_df(spark, [])).isEmpty()


def test_prevents_header_injection_and_parses_folded_fields(spark):
    header = build_header(
        {"WARC-Target-URI": F.lit("a\r\nWARC-Type: forged"), "Absent": F.lit(None)},
        F.lit(b""),
    )
    values = [
        get_header_field(header, name)
        for name in ("WARC-Target-URI", "WARC-Type", "Absent")
    ]
    folded = get_header_field(
        F.lit("WARC/1.0\r\nNote:  one\r\n\t two \r\nNote: later"), "note"
    )
    assert collect_rows(spark.range(1).select(*values, folded)) == [
        ("a%0D%0AWARC-Type: forged", None, None, "one two")
    ]
