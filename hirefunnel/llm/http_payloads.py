"""Parse the status and headers of an archived HTTP response, and decode its body's transfer and content encodings."""

import codecs
import re
import zlib
from typing import NamedTuple

from hirefunnel.llm.warc import Fields, parse_fields

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*(?:\n|\Z)")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_MAX_DECOMPRESSED_BYTES = 256 << 20
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class UnreadablePayloadError(ValueError):
    """Raised when a payload cannot be decoded. The message is a short reason that can be aggregated across a crawl."""


class Response(NamedTuple):
    status: int
    headers: Fields
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        status_match = _STATUS_LINE.match(block)
        if not status_match:
            raise UnreadablePayloadError("not an HTTP response")
        head, body = [*_BLANK_LINE.split(block, maxsplit=1), b""][:2]
        return cls(int(status_match[1]), parse_fields(head.decode("latin-1")), body)

    def header(self, name: str) -> str:
        """Return the header's first value in lowercase, or an empty string if absent. `name` must be lowercase."""
        return next(
            (
                value.lower()
                for header_name, value in self.headers
                if header_name.lower() == name
            ),
            "",
        )

    def media_type(self) -> str:
        return self.header("content-type").partition(";")[0].strip()

    def entity(self) -> bytes:
        """Return the body with chunked transfer encoding removed. Some crawlers dechunk it but keep the header."""
        if "chunked" not in self.header("transfer-encoding") or not _CHUNK_HEADER.match(
            self.body
        ):
            return self.body
        chunks, offset = [], 0
        while (chunk_header := _CHUNK_HEADER.match(self.body, offset)) and (
            chunk_size := int(chunk_header[1], 16)
        ):
            offset = min(chunk_header.end() + chunk_size, len(self.body))
            chunks.append(self.body[chunk_header.end() : offset])
        return b"".join(chunks)

    def text(self) -> str:
        """Decode the body, trying the byte order mark, the Content-Type charset, the page's charset, then UTF-8."""
        content = _decompress(self.entity(), self.header("content-encoding"))
        bom_charsets = [
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if content.startswith(bom)
        ]
        for charset in [
            *bom_charsets,
            *_CHARSET.findall(
                f"{self.header('content-type')} {content[:1024].decode('latin-1')}"
            ),
        ]:
            try:
                return content.decode(charset, errors="replace")
            except (LookupError, UnicodeError):
                continue
        return content.decode(errors="replace")


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayloadError("unknown content encoding")
    # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise UnreadablePayloadError("decompression bomb")
        return content
    raise UnreadablePayloadError("damaged compression")
