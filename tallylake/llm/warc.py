"""Read and write gzipped WARC archives (ISO 28500), with records as rows of `head` and `block`.

`head` is the version line and header fields as text, exactly as they appear in the archive, and
`block` is the record's content as bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.frames import let

BLANK_LINE = "\r\n\r\n"

_SEPARATOR = BLANK_LINE.encode()
_HEADER_PATTERN = re.compile(
    rb"(?is)\s*+(WARC/\d\.\d+(?=\r\n).*?\r\nContent-Length:[ \t]*(\d{1,10})(?!\d).*)"
)
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "damaged": pa.bool_(),
    }
)
# Spark's base-32 alphabet and the RFC 4648 alphabet used by WARC digests.
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `*.gz` files under `path` as `archive`, `head`, `block` and `damaged`.

    A file may be a single gzip stream or one per record. Spark streams each file through one task, split
    on blank lines, and records are reassembled by Content-Length, so memory use scales with the largest
    record rather than the file. A record with an incorrect length is flagged as `damaged`, as are bytes
    outside any record, which are returned with a null `head`.
    """
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    chunks = chunks.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
    return chunks.mapInArrow(
        _assemble_record_batches,
        "archive string, head string, block binary, damaged boolean",
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records to a new directory, one gzipped WARC file per partition. Rows with a null `head` are skipped."""
    block = F.coalesce(F.col("block").cast("string"), F.lit(""))
    content = records.where(F.col("head").isNotNull()).select(
        F.concat("head", F.lit(BLANK_LINE), block)
    )
    content.write.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return the first value of a WARC or HTTP header field, unfolded, or null if it is missing or empty."""
    value = F.regexp_extract(
        header, rf"(?i)\n{name}:([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)", 1
    )
    return let(
        F.trim(F.regexp_replace(value, r"[\r\n\t]\s*+", " ")),
        lambda text: F.when(text != "", text),
    )


def build_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record header from the non-null `fields` and the digest and length of `block`.

    Line breaks in values are percent-encoded to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.length(block).cast("string"),
    }

    def format_field(name: str, value: Column) -> Column:
        encoded = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), encoded)

    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *map(format_field, fields, fields.values())
    )


def digest(data: Column) -> Column:
    """Compute the conventional WARC digest: `sha1:` followed by the base32-encoded SHA-1."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(F.concat(*parts), *_BASE32)

    return F.concat(F.lit("sha1:"), let(F.sha1(data), hex_to_base32))


def record_id(name: Column) -> Column:
    """Derive a deterministic record id from `name`, so that ids are stable across task retries."""
    return F.regexp_replace(
        F.sha1(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _assemble_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (path.as_py(), chunk.as_py())
        for batch in batches
        for path, chunk in zip(*batch.columns, strict=True)
    )
    rows, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for header, block, damaged in _parse_records(
            map(itemgetter(1), archive_chunks)
        ):
            rows.append(
                {"archive": archive, "head": header, "block": block, "damaged": damaged}
            )
            buffered_bytes += len(archive) + len(header or "") + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[str | None, bytes, bool]]:
    chunks = iter(chunks)
    for chunk in chunks:
        if header_match := _HEADER_PATTERN.match(chunk):
            content_length = int(header_match[2])
            data = bytearray()
            while (
                len(data) < content_length
                and (next_chunk := next(chunks, None)) is not None
            ):
                data += next_chunk + _SEPARATOR
            damaged = len(data) < content_length or bool(data[content_length:].strip())
            block = data.removesuffix(_SEPARATOR) if damaged else data[:content_length]
            yield header_match[1].decode(errors="replace"), bytes(block), damaged
        elif chunk.strip():
            yield None, chunk, True
