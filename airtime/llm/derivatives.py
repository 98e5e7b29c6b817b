"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record: a JSON summary of its headers, title and links. A
response with a text payload also produces a ``conversion`` record with the plain text. Both
reference the response by id, URI and date, and each other via ``WARC-Concurrent-To``. Record ids
are derived deterministically from the response, so reruns produce byte-identical output.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.llm.arrays import BATCH_BYTES, text_batch_slices
from airtime.llm.html_text import Page, parse_page
from airtime.llm.http_body import (
    MAX_DECODED_BYTES,
    BodyTooLargeError,
    decode,
    decompress_body,
)

_HEADER_FIELD_PATTERN = re.compile(
    r"\n([^:\s]+):[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)"
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def build_derivatives(
    records: DataFrame, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> DataFrame:
    """Return ``header`` and ``block`` of the records derived from each response in ``records``.

    Other record types and rows without a header are skipped. A null block is treated as empty. A
    payload that isn't text, can't be decompressed, or decompresses to over ``max_decoded_bytes``
    produces only the metadata record, with the reason in ``unconverted``. Other payloads are
    converted in full, with invalid bytes replaced by U+FFFD. Responses are not deduplicated. Other
    columns are ignored.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in text_batch_slices(batch["block"])
        ):
            for header, block in zip(rows["header"].tolist(), rows["block"].tolist()):
                derived = list(_derive_records(header, block, max_decoded_bytes))
                buffer += derived
                if (
                    buffer_bytes := buffer_bytes
                    + sum(len(content) for _, content in derived)
                ) > BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), ["header", "block"])
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), ["header", "block"])

    return records.select("header", "block").mapInArrow(
        process_partition, "header string, block binary"
    )


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


class _HeaderFields:
    """Case-insensitive lookup of the fields after the first line of a WARC or HTTP header."""

    def __init__(self, header: str):
        self.pairs = [
            (name, value.strip())
            for name, value in _HEADER_FIELD_PATTERN.findall(header)
        ]
        self._first = {name.lower(): value for name, value in reversed(self.pairs)}

    def __getitem__(self, name: str) -> str:
        return self._first.get(name.lower(), "")


def _derive_records(
    header: str | None, block: bytes | None, max_decoded_bytes: int
) -> Iterator[tuple[str, bytes]]:
    warc_fields = _HeaderFields(header or "")
    block = block or b""
    if warc_fields["WARC-Type"].lower() != "response":
        return
    http_header, payload = _split_http(block)
    http_fields = _HeaderFields(http_header)
    page, skip_reason = _read_payload(
        payload, http_fields if http_header else warc_fields, max_decoded_bytes
    )
    block_digest = sha1_digest(block)
    payload_digest = sha1_digest(payload)
    source_key = warc_fields["WARC-Record-ID"] or header + block_digest
    record_ids = {
        record_type: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}:{source_key}')}>"
        for record_type in (("metadata", "conversion") if page else ("metadata",))
    }

    def build_record(
        record_type: str, concurrent_type: str, content_type: str, content: bytes
    ) -> tuple[str, bytes]:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": warc_fields["WARC-Date"],
            "WARC-Target-URI": warc_fields["WARC-Target-URI"],
            "WARC-Refers-To": warc_fields["WARC-Record-ID"],
            "WARC-Concurrent-To": record_ids.get(concurrent_type),
            "WARC-Block-Digest": sha1_digest(content),
            "WARC-Source-Payload-Digest": warc_fields["WARC-Payload-Digest"]
            or payload_digest,
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        lines = (f"{name}: {value}" for name, value in fields.items() if value)
        return "\r\n".join(["WARC/1.1", *lines]), content

    metadata = {
        "warc_headers": warc_fields.pairs,
        "http_status": http_header.partition("\n")[0].strip() or None,
        "http_headers": http_fields.pairs,
        "block_digest": block_digest,
        "block_digest_matches": _verify_digest(warc_fields["WARC-Block-Digest"], block),
        "payload_digest": payload_digest,
        "payload_digest_matches": _verify_digest(
            warc_fields["WARC-Payload-Digest"], payload
        ),
        "payload_bytes": len(payload),
        "unconverted": skip_reason,
        "title": page and page.title,
        "links": page.links if page else [],
    }
    yield build_record(
        "metadata", "conversion", "application/json", json.dumps(metadata).encode()
    )
    if page:
        text = page.text.encode(errors="replace")
        yield build_record("conversion", "metadata", "text/plain; charset=utf-8", text)


def _split_http(block: bytes) -> tuple[str, bytes]:
    """Split a block into its HTTP header and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    header, *payload = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return header.decode("latin-1"), b"".join(payload)


def _verify_digest(declared: str, data: bytes) -> bool | None:
    """Check a base32 or hex digest against the data. Return None if missing or unsupported."""
    algorithm, _, value = declared.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _read_payload(
    payload: bytes, fields: _HeaderFields, max_decoded_bytes: int
) -> tuple[Page, None] | tuple[None, str]:
    """Parse a payload and return ``(page, None)``, or ``(None, reason)`` if it is skipped."""
    mime_type = fields["Content-Type"].partition(";")[0].strip().lower() or "text/html"
    if not mime_type.startswith("text/") and "html" not in mime_type:
        return None, "the payload isn't text"
    encodings = f"{fields['Content-Encoding']},{fields['Transfer-Encoding']}"
    try:
        body = decompress_body(payload, encodings, max_decoded_bytes)
    except BodyTooLargeError as error:
        return None, str(error)
    if body is None:
        return None, "the body can't be unpacked"
    text = decode(body, fields["Content-Type"])
    return parse_page(text) if "html" in mime_type else Page(None, text, []), None
