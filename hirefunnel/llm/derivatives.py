"""Derive metadata and plain-text records from web crawl responses.

Both record types reference their response in WARC-Refers-To and copy its target URI and date. The metadata record also
references the text record in WARC-Concurrent-To. Its JSON block preserves all source WARC and HTTP headers in order,
plus the declared and actual digests, so the text can be traced and verified without the original archive.
"""

import base64
import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from hirefunnel.llm.html_text import parse_page
from hirefunnel.llm.http_payloads import Response, UnreadablePayloadError
from hirefunnel.llm.tasks import map_batches
from hirefunnel.llm.warc import (
    RECORD_SCHEMA,
    Record,
    batch_records,
    digest,
    new_record,
    parse_fields,
    record_id,
    iter_records,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Emit a `metadata` record followed by a `conversion` record for each response in `records` (`header`, `block`).

    HTML and plain text are converted in full, and an empty page yields empty text. Any other response, including one
    with a null or corrupt block, yields only metadata with a `problem` field. Other record types and rows without a
    header are skipped. Record IDs are derived from the source record, so duplicate rows and reruns produce identical
    records. No shuffle is required, and other columns are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_records(chain.from_iterable(map(derive, iter_records(batches))))

    return map_batches(records.select("header", "block"), derive_batches, RECORD_SCHEMA)


def derive(source: Record) -> list[Record]:
    fields = parse_fields(source.header)
    headers = {name.lower(): value for name, value in reversed(fields)}
    if headers.get("warc-type", "").lower() != "response":
        return []
    block_digest = _verify_digest(headers.get("warc-block-digest"), source.block)
    http_metadata, text = _parse_response(
        source.block, headers.get("warc-payload-digest")
    )
    metadata = json.dumps(
        {"warc_headers": fields, "block_digest": block_digest, **http_metadata},
        separators=(",", ":"),
    )

    source_key = f"{source.header} {block_digest['actual']}"
    metadata_id = record_id(f"metadata {source_key}")
    text_id = record_id(f"conversion {source_key}")
    inherited_fields = [
        ("WARC-Date", headers.get("warc-date")),
        ("WARC-Target-URI", headers.get("warc-target-uri")),
        ("WARC-Refers-To", headers.get("warc-record-id")),
    ]
    metadata_fields = [
        ("WARC-Type", "metadata"),
        ("WARC-Record-ID", metadata_id),
        *inherited_fields,
    ]
    metadata_fields.append(("Content-Type", "application/json"))
    if text is None:
        return [new_record(metadata_fields, metadata.encode())]
    text_fields = [
        ("WARC-Type", "conversion"),
        ("WARC-Record-ID", text_id),
        *inherited_fields,
    ]
    text_fields += [
        ("WARC-Truncated", headers.get("warc-truncated")),
        ("Content-Type", "text/plain; charset=utf-8"),
    ]
    return [
        new_record(
            [*metadata_fields, ("WARC-Concurrent-To", text_id)], metadata.encode()
        ),
        new_record(text_fields, text.encode(errors="replace")),
    ]


def _parse_response(
    block: bytes, declared_digest: str | None
) -> tuple[dict, str | None]:
    """Parse an HTTP response into (metadata, text). The text is None if it cannot be extracted."""
    metadata = {}
    try:
        response = Response.parse(block)
        # Crawlers differ on whether the digest of a chunked payload includes the chunk headers.
        payload_digest = _verify_digest(
            declared_digest, response.entity(), response.body
        )
        metadata = {
            "http_status": response.status,
            "http_headers": response.headers,
            "payload_digest": payload_digest,
        }
        media_type = response.media_type()
        if media_type == "text/plain":
            return metadata, response.text()
        if media_type not in _HTML_TYPES and (
            media_type or not response.entity().lstrip().startswith(b"<")
        ):
            raise UnreadablePayloadError("not text")
        page = parse_page(response.text())
        return {
            **metadata,
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        }, page.text
    except UnreadablePayloadError as error:
        return {**metadata, "problem": str(error)}, None


def _verify_digest(declared: str | None, *variants: bytes) -> dict:
    """Check if the declared digest matches any content variant. `matches` is None for a missing or unsupported one."""
    actual = digest(variants[0])
    algorithm, _, value = (declared or "").lower().replace("-", "").partition(":")
    matches = None
    if algorithm in _DIGEST_ALGORITHMS:
        hashes = (
            hashlib.new(algorithm, variant, usedforsecurity=False).digest()
            for variant in variants
        )
        encodings = (
            encoded
            for raw in hashes
            for encoded in (raw.hex(), base64.b32encode(raw).decode().lower())
        )
        matches = declared == actual or any(
            value.rstrip("=") == encoded.rstrip("=") for encoded in encodings
        )
    return {"declared": declared, "actual": actual, "matches": matches}
