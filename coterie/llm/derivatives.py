"""Derive metadata (WAT) and plain-text (WET) records from the responses of a web archive."""

import base64
import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from coterie.llm.warc import (
    RECORD_SCHEMA,
    digest,
    header_field,
    make_record,
    parse_fields,
    read_warc,
    iter_record_batches,
    make_record_id,
    write_warc,
)
from coterie.llm.web_pages import Page, Response
from coterie.scratch import discard, materialize

_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records: DataFrame, max_body_bytes: int | None = None) -> DataFrame:
    """Derive linked WAT and WET records from each ``(header, block)`` response record, without a shuffle.

    The ``metadata`` record holds JSON with the response's WARC and HTTP fields in their original order,
    digest validation results, and the page's title, meta tags and links. HTML and plain-text responses,
    including empty ones, also produce a ``conversion`` record that holds the UTF-8 text and is referenced
    in the JSON. If the body cannot be decoded or decompresses to more than ``max_body_bytes`` (unlimited
    by default), conversion is skipped and the JSON records the reason. A truncated chunked or compressed
    body yields partial text, and its records are marked with ``WARC-Truncated``.

    Both records inherit the response's date and URI, reference it in ``WARC-Refers-To``, and copy its
    digests to ``WARC-Source-Block-Digest`` and ``WARC-Source-Payload-Digest``; missing digests are
    computed. Record ids are deterministic, so duplicate rows produce duplicate records. Other record
    types and null headers are skipped, a null block is treated as empty, and extra columns are ignored.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["header"], batch["block"])
        )
        derived = (
            _derive_from_response(header.as_py(), block.as_py() or b"", max_body_bytes)
            for header, block in pairs
        )
        return iter_record_batches(record for group in derived for record in group)

    responses = records.select("header", "block").filter(
        trim(header_field("WARC-Type")) == "response"
    )
    return responses.mapInArrow(process_batches, RECORD_SCHEMA)


def build_derivatives(
    spark: SparkSession,
    warc_path: str,
    wat_dir: str,
    wet_dir: str,
    max_body_bytes: int | None = None,
) -> None:
    """Read the WARC files at ``warc_path`` once and write their WAT and WET files to two new directories."""
    derived = materialize(derive_records(read_warc(spark, warc_path), max_body_bytes))
    write_warc(
        derived.filter(header_field("WARC-Type") == "metadata"), wat_dir, ".warc.wat.gz"
    )
    write_warc(
        derived.filter(header_field("WARC-Type") == "conversion"),
        wet_dir,
        ".warc.wet.gz",
    )
    discard(derived)


def flatten_derived_records(derived: DataFrame) -> DataFrame:
    """Flatten :func:`derive_records` output into columns for the main header fields and the block text."""
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "target_uri": "WARC-Target-URI",
        "date": "WARC-Date",
        "source_block_digest": "WARC-Source-Block-Digest",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    columns = [header_field(name).alias(column) for column, name in fields.items()]
    return derived.select(*columns, col("block").cast("string").alias("content"))


def _derive_from_response(
    header: str, block: bytes, max_body_bytes: int | None
) -> list[tuple[str, bytes]]:
    _, fields = parse_fields(header)
    source_fields = {name.lower(): value for name, value in reversed(fields)}
    response = Response.parse(block)
    block_digest = source_fields.get("warc-block-digest") or digest(block)
    source_id = source_fields.get("warc-record-id") or header + block_digest
    inherited_fields = [
        ("WARC-Refers-To", source_fields.get("warc-record-id")),
        ("WARC-Target-URI", source_fields.get("warc-target-uri")),
        ("WARC-Date", source_fields.get("warc-date")),
        ("WARC-Source-Block-Digest", block_digest),
        (
            "WARC-Source-Payload-Digest",
            source_fields.get("warc-payload-digest") or digest(response.payload),
        ),
    ]
    ids = {
        record_type: make_record_id(f"{record_type} of {source_id}")
        for record_type in ("metadata", "conversion")
    }
    truncation_reason = source_fields.get("warc-truncated")

    def build_record(
        record_type: str, content_type: str, content: str
    ) -> tuple[str, bytes]:
        record_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", ids[record_type]),
            ("Content-Type", content_type),
        ]
        record_fields += [*inherited_fields, ("WARC-Truncated", truncation_reason)]
        return make_record(record_fields, content.encode(errors="replace"))

    metadata = {
        "warc_fields": fields,
        "block_digest_valid": _verify_digest(
            source_fields.get("warc-block-digest"), block
        ),
        "payload_digest_valid": _verify_digest(
            source_fields.get("warc-payload-digest"), response.payload
        ),
        "http_status_line": response.status_line,
        "http_fields": response.fields,
        "payload_bytes": len(response.payload),
    }
    try:
        page, is_complete = _read_page(response, max_body_bytes)
    except ValueError as error:
        metadata["not_converted"], wet_records = str(error), []
    else:
        truncation_reason = truncation_reason or (
            None if is_complete else "unspecified"
        )
        metadata.update(
            title=page.title,
            metas=page.metas,
            links=page.links,
            conversion=ids["conversion"],
        )
        wet_records = [
            build_record("conversion", "text/plain; charset=utf-8", page.text)
        ]
    return [
        build_record(
            "metadata", "application/json", json.dumps(metadata, ensure_ascii=False)
        ),
        *wet_records,
    ]


def _read_page(response: Response, max_body_bytes: int | None) -> tuple[Page, bool]:
    media_type = response.value("content-type").partition(";")[0].strip()
    is_html = media_type in _HTML_TYPES or (
        not media_type and response.payload.lstrip().startswith(b"<")
    )
    if not is_html and media_type != "text/plain":
        raise ValueError(f"no text in media type: {media_type or 'unknown'}")
    text, is_complete = response.body(max_body_bytes)
    return Page.parse(text) if is_html else Page(text), is_complete


def _verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against ``data``. Return None if it is missing or its algorithm is unsupported."""
    label, _, value = (expected or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=").upper() in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
