"""Decompress raw HTTP response bodies and decode them to text."""

from __future__ import annotations

import codecs
import re
import zlib

import pyarrow as pa

# A decompression bomb can expand from kilobytes to gigabytes, failing the task and every retry.
MAX_DECODED_BYTES = 64 * 1024 * 1024

_CHUNK_SIZE_PATTERN = re.compile(
    rb"\s*([0-9a-fA-F]+)(?![0-9a-fA-F])[ \t]*(?:;[^\n]*|\r)?\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"

# Content encodings decompressed by Arrow, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# A byte order mark takes precedence over any declared encoding.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_LE: "utf-16",
    codecs.BOM_BE: "utf-16",
}

# Browsers decode pages that declare one of these as Windows-1252, and authors rely on that.
_WINDOWS_1252_ALIASES = ("ascii", "iso8859-1")

# A page must declare its encoding within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024


class BodyTooLargeError(ValueError):
    """Raised when a decompressed body exceeds the size limit."""


def decompress_body(
    body: bytes, encodings: str, max_bytes: int = MAX_DECODED_BYTES
) -> bytes | None:
    """Decode a body using its comma-separated HTTP encodings, in reverse order.

    Returns None if an encoding is unsupported or the data is corrupt. Raises
    :class:`BodyTooLargeError` as soon as the decompressed size exceeds ``max_bytes``.
    """
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            if encoding in ("chunked", "identity"):
                body = _decode_chunked(body) if encoding == "chunked" else body
                continue
            if encoding in ("gzip", "x-gzip", "deflate"):
                body = _inflate(body, max_bytes + 1, may_be_bare=encoding == "deflate")
            elif encoding in _ARROW_CODECS:
                body = _decompress_with_codec(
                    body, max_bytes + 1, _ARROW_CODECS[encoding]
                )
            else:
                return None
            if len(body) > max_bytes:
                raise BodyTooLargeError(
                    f"the body unpacks to more than {max_bytes} bytes"
                )
    except (OSError, zlib.error):
        return None
    return body


def decode(body: bytes, content_type: str) -> str:
    """Decode a body to text using its BOM, header charset, page charset or UTF-8, in that order."""
    bom_encoding = next(
        (encoding for bom, encoding in _BOM_ENCODINGS.items() if body.startswith(bom)),
        None,
    )
    charset_match = _CHARSET_PATTERN.search(
        f"{content_type} {body[:_CHARSET_PRESCAN_BYTES].decode('latin-1')}"
    )
    try:
        encoding = (
            bom_encoding
            or codecs.lookup(charset_match[1] if charset_match else "utf-8").name
        )
        text = body.decode(
            "cp1252" if encoding in _WINDOWS_1252_ALIASES else encoding,
            errors="replace",
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _inflate(body: bytes, remaining_bytes: int, may_be_bare: bool) -> bytes:
    """Decompress all members of a gzip or zlib stream. Truncated input gives partial output."""
    has_header = (
        body.startswith(_GZIP_MAGIC) or int.from_bytes(body[:2], "big") % 31 == 0
    )
    wbits = -zlib.MAX_WBITS if may_be_bare and not has_header else zlib.MAX_WBITS + 32
    members = []
    while remaining_bytes and (not members or body.startswith(_GZIP_MAGIC)):
        decompressor = zlib.decompressobj(wbits)
        members.append(decompressor.decompress(body, remaining_bytes))
        body = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
    return b"".join(members)


def _decompress_with_codec(body: bytes, max_bytes: int, codec: str) -> bytes:
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    decompressed = bytearray()
    while len(decompressed) < max_bytes and (chunk := stream.read(1 << 16)):
        decompressed += chunk
    return bytes(decompressed)


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers already do this but keep the header."""
    chunks, pos = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, pos)) and (
        length := int(size_match[1], 16)
    ):
        pos = min(size_match.end() + length, len(body))
        chunks.append(body[size_match.end() : pos])
    return b"".join(chunks) if chunks or size_match else body
