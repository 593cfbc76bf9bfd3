"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Charsets that browsers decode using a superset (WHATWG Encoding Standard).
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}
# Python codecs that are not allowed as a page's charset.
_UNSUPPORTED_CODECS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
    "utf-7",
)


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header (case-insensitive), or None if it is missing."""
        name = name.lower()
        for key, value in self.fields:
            if key.lower() == name:
                return value
        return None


def parse_message(content: bytes, protocol: bytes) -> Message:
    """Parse a message, raising ``ValueError`` unless it starts with a complete ``protocol`` header."""
    separator = _BLANK_LINE.search(content) if content.startswith(protocol) else None
    if not separator:
        raise ValueError(f"no {protocol.decode().rstrip('/')} header")
    header_text = content[: separator.start()].decode(errors="backslashreplace")
    first_line, *lines = _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    return Message(first_line.strip(), fields, content[separator.end() :])


def get_content_length(record: Message) -> int:
    """Return the record's ``Content-Length``, raising ``ValueError`` if it is missing or invalid."""
    length = record.get("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no content length")
    return int(length)


def parse_record(content: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise ``ValueError`` if malformed."""
    record = parse_message(content, b"WARC/")
    length = get_content_length(record)
    if len(record.body) < length:
        raise ValueError("block is cut off")
    return record._replace(body=record.body[:length])


def format_record(fields: Sequence[tuple[str, str]], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, adding ``Content-Length``."""
    lines = [
        f"{name}: {value}\r\n"
        for name, value in (*fields, ("Content-Length", len(block)))
    ]
    return b"".join([f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block, RECORD_END])


def digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def has_digest_mismatch(expected_digest: str | None, content: bytes) -> bool:
    """Return whether a hex or Base32 digest fails to match. Unknown algorithms are not checked."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def dechunk_body(response: Message) -> bytes:
    """Decode HTTP chunked transfer encoding. A body that is not chunked is returned unchanged."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while offset < len(response.body) and (
        match := _CHUNK_SIZE.match(response.body, offset)
    ):
        size = int(match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = match.end() + size
        chunks.append(response.body[match.end() : offset])
    return b"".join(chunks) or response.body


def decode_text(response: Message, max_inflated_bytes: int) -> str:
    """Decode the body to text using browser-style charset detection, falling back to UTF-8."""
    body = dechunk_body(response)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _inflate(body, max_inflated_bytes)
    elif content_encoding != "identity":
        raise ValueError(f"unknown content encoding {content_encoding}")
    try:
        text = body.decode(
            _detect_charset(response.get("Content-Type") or "", body), errors="replace"
        )
    except LookupError:
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _inflate(body: bytes, max_bytes: int) -> bytes:
    """Decompress gzip, zlib, or the raw deflate stream that some servers send instead."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ValueError("body inflates beyond the limit")
        # Raw deflate has no header to identify it, so require a complete stream with no trailing data.
        if wbits > 0 or (decompressor.eof and not decompressor.unused_data):
            return decompressed
    raise ValueError("body cannot be inflated")


def _detect_charset(content_type: str, body: bytes) -> str:
    """Detect the charset from the BOM, header or body, in that order. May raise ``LookupError``."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return charset
    header_match = _CHARSET.search(content_type)
    match = header_match or _CHARSET.search(body[:1024].decode("latin-1"))
    charset = codecs.lookup(match[1]).name if match else "utf-8"
    # If an in-page declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    if charset in _UNSUPPORTED_CODECS or (
        not header_match and charset.startswith("utf-")
    ):
        return "utf-8"
    return _CHARSET_SUPERSETS.get(charset, charset)
