"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Python decodes the HTTP payloads and flattens the HTML. Spark builds the JSON, ids, digests and WARC
headers, all without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import map_texts
from tallylake.llm.markup import parse_attributes, parse_page
from tallylake.llm.warc import digest, get_header_field, build_header, record_id

_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER = re.compile(r"\n([^\s:]++):([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)")
_STATUS = re.compile(r"HTTP/\S++ +([0-9]{3})")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE)
_CHARSET_SEARCH_BYTES = 1024
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_NAME_VALUE_PAIRS_TYPE = "array<struct<name string, value string>>"
_RESPONSE_SCHEMA = (
    f"status int, http_headers {_NAME_VALUE_PAIRS_TYPE}, payload_start int, problem string, "
    f"title string, metas {_NAME_VALUE_PAIRS_TYPE}, links array<string>, plain string"
)


def derive_records(records: DataFrame, max_inflated_bytes: int = 1 << 28) -> DataFrame:
    """Derive metadata and conversion records for each response in a DataFrame of `head` and `block`.

    Each response produces a `metadata` record: JSON with the source's WARC and HTTP headers in order, its
    digests and whether they are valid, and the page's title, meta tags and links. HTML and plain-text
    responses also produce a `conversion` record with all visible text, one block per line. Both reference
    the response in WARC-Refers-To and keep its target URI and date, and the metadata references the
    conversion in WARC-Concurrent-To. The output columns are `record_type`, `record_id`, `refers_to`,
    `target_uri`, `source_digest` (of the payload), `head` and `block`.

    Other record types and rows with a null `head` are skipped. A null `block` is treated as empty, and
    fields missing from the source are omitted. Payloads are never truncated; one that cannot be decoded, or
    decompresses to more than `max_inflated_bytes`, produces only metadata, with the error in `problem`. Ids
    are derived from the source's header and content, so duplicate rows produce duplicate records. Other
    columns are ignored.
    """
    header = F.col("head")
    block = F.coalesce("block", F.lit(b""))
    responses = records.where(
        F.lower(get_header_field(header, "WARC-Type")) == "response"
    )
    responses = responses.select(header, block.alias("source"), block.alias("text"))
    parse = partial(_parse_response, max_inflated_bytes=max_inflated_bytes)
    parsed = map_texts(
        responses,
        lambda batch: zip(*map(parse, batch.to_pylist()), strict=True),
        _RESPONSE_SCHEMA,
    )
    enriched = parsed.withColumns(
        {
            "refers_to": get_header_field(header, "WARC-Record-ID"),
            "target_uri": get_header_field(header, "WARC-Target-URI"),
            "date": get_header_field(header, "WARC-Date"),
            "block_digest": digest(F.col("source")),
            "source_digest": digest(F.substr("source", F.col("payload_start") + 1)),
        }
    )
    ids = {
        record_type: record_id(
            F.concat_ws(" ", F.lit(record_type), header, "block_digest")
        )
        for record_type in ("metadata", "conversion")
    }
    enriched = enriched.withColumn(
        "conversion_id", F.when(F.col("plain").isNotNull(), ids["conversion"])
    )

    def build_record(
        record_type: str,
        derived_id: Column,
        concurrent_to: Column,
        content_type: str,
        content: Column,
    ) -> Column:
        return F.struct(
            F.lit(record_type).alias("record_type"),
            derived_id.alias("record_id"),
            concurrent_to.alias("sibling"),
            F.lit(content_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    derived_records = F.array(
        build_record(
            "metadata",
            ids["metadata"],
            F.col("conversion_id"),
            "application/json",
            _metadata(header),
        ),
        build_record(
            "conversion",
            F.col("conversion_id"),
            F.lit(None),
            "text/plain; charset=utf-8",
            F.col("plain"),
        ),
    )
    exploded = enriched.select(
        "refers_to", "target_uri", "date", "source_digest", F.inline(derived_records)
    )
    header_fields = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "sibling",
        "WARC-Source-Payload-Digest": "source_digest",
        "Content-Type": "content_type",
    }
    derived_header = build_header(
        {name: F.col(column) for name, column in header_fields.items()}, F.col("block")
    )
    return exploded.where(F.col("record_id").isNotNull()).select(
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_digest",
        derived_header.alias("head"),
        "block",
    )


def _metadata(header: Column) -> Column:
    def verify_digest(field_name: str, computed_column: str) -> Column:
        declared = get_header_field(header, field_name)
        is_valid = F.when(
            declared.rlike("(?i)^sha1:[A-Z2-7]{32}$"),
            F.upper(declared) == F.upper(computed_column),
        )
        return F.struct(
            declared.alias("stated"),
            F.col(computed_column).alias("computed"),
            is_valid.alias("holds"),
        )

    def build_pair(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), F.trim(value).alias("value"))

    names, values = (
        F.regexp_extract_all(header, F.lit(_HEADER.pattern), group) for group in (1, 2)
    )
    return F.to_json(
        F.struct(
            F.zip_with(names, values, build_pair).alias("warc_headers"),
            verify_digest("WARC-Block-Digest", "block_digest").alias("block_digest"),
            verify_digest("WARC-Payload-Digest", "source_digest").alias(
                "payload_digest"
            ),
            *("status", "http_headers", "problem", "title", "metas", "links"),
        )
    )


def _parse_response(block: bytes, max_inflated_bytes: int) -> tuple:
    """Parse a block into the columns of `_RESPONSE_SCHEMA`. A non-HTTP block is treated entirely as payload."""
    payload_start = _HEAD_END.search(block).end() if block.startswith(b"HTTP/") else 0
    header_text = block[:payload_start].decode("latin-1")
    headers = [(name, value.strip()) for name, value in _HEADER.findall(header_text)]
    header_map = {name.lower(): value.lower() for name, value in headers}
    status_match = _STATUS.match(header_text)
    http_fields = status_match and int(status_match[1]), headers, payload_start

    media_type = header_map.get("content-type", "").partition(";")[0].strip()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return *http_fields, None, None, None, None, None
    try:
        text = _decode_text(
            _decode_payload(block[payload_start:], header_map, max_inflated_bytes),
            header_map.get("content-type", ""),
        )
    except (ValueError, zlib.error) as error:
        return *http_fields, str(error), None, None, None, None
    if media_type == "text/plain":
        return *http_fields, None, None, None, None, text

    page = parse_page(text)
    metas = [
        (tag.get("name") or tag.get("property"), tag.get("content"))
        for tag in map(parse_attributes, page.metas)
    ]
    links = [link for tag in page.links if (link := parse_attributes(tag).get("href"))]
    plain_text = "\n".join(block.text for block in page.blocks)
    return (
        *http_fields,
        None,
        page.title,
        [meta for meta in metas if meta[0]],
        links,
        plain_text,
    )


def _decode_payload(payload: bytes, headers: dict[str, str], max_bytes: int) -> bytes:
    """Decode the payload's transfer and content encodings."""
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK.match(payload):
        payload = b"".join(_iter_chunks(payload))
    encoding = headers.get("content-encoding") or "identity"
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Some servers send deflate without the zlib header, which starts with 0x78.
    is_raw_deflate = encoding == "deflate" and not payload.startswith(b"\x78")
    inflated = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    ).decompress(payload, max_bytes + 1)
    if len(inflated) > max_bytes:
        raise ValueError(f"inflates to more than {max_bytes} bytes")
    return inflated


def _iter_chunks(payload: bytes) -> Iterator[bytes]:
    position = 0
    while (chunk_header := _CHUNK.match(payload, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = chunk_header.end() + size
        yield payload[chunk_header.end() : position]


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the header's charset, or else the page's, falling back to UTF-8. Invalid bytes become U+FFFD."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:_CHARSET_SEARCH_BYTES].decode("latin-1")
    )
    try:
        return (
            body.decode(charset_match[1] if charset_match else "utf-8", "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")
