"""Unicode-aware trimming, and decoding of point-of-sale log files with mixed encodings."""

import io
import operator
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Encodings used by POS terminals, in fallback order. The last accepts any byte.
_ENCODINGS = ("utf-8", "cp1252", "latin-1")

# Bytes that are undefined in Windows-1252.
_NOT_IN_CP1252 = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

# Approximate decoding chunk size, and the size at which a batch of files is flushed to Spark.
_PIECE_BYTES = 1 << 20


def trim(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's default removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def detect_encoding(content: Column | str) -> Column:
    """Return the first of ``utf-8``, ``cp1252`` and ``latin-1`` that decodes the entire file."""
    undefined_byte_checks = (
        F.contains(content, F.lit(bytes([byte]))) for byte in _NOT_IN_CP1252
    )
    is_utf8 = F.is_valid_utf8(content)
    fallback_encoding = F.when(
        reduce(operator.or_, undefined_byte_checks), "latin-1"
    ).otherwise("cp1252")
    return F.when(is_utf8, "utf-8").when(~is_utf8, fallback_encoding)


def decode_lines(content: Column | str) -> Column:
    """Decode a file into an array of lines, using the encoding that ``detect_encoding`` reports.

    Lines end at CRLF, LF, CR, VT, FF, U+001C to U+001E, U+0085, U+2028 or U+2029. A trailing line
    break does not produce an extra empty line.

    This is an Arrow UDF with one call per file. Spark's ``decode`` lacks Windows-1252, and
    emulating it with ``translate`` and ``regexp_replace`` takes about five times as long. Lines use
    several times more memory as Python strings, so each batch is decoded and returned in small
    sub-batches, and the lines of a large file are converted to Arrow in chunks.
    """
    return F.arrow_udf(_lines_of, ArrayType(StringType()))(content)


def _iter_line_chunks(data: pa.Buffer, encoding: str) -> Iterator[pa.Array]:
    """Yield a file's lines in consecutive chunks, split on line boundaries."""
    with io.TextIOWrapper(pa.BufferReader(data), encoding) as text:
        while chunk := text.read(_PIECE_BYTES) + text.readline():
            yield pa.array(chunk.splitlines(), pa.string())


def _decode_file(data: pa.Buffer) -> list[pa.Array]:
    for encoding in _ENCODINGS[:-1]:
        with suppress(UnicodeDecodeError):
            return list(_iter_line_chunks(data, encoding))
    return list(_iter_line_chunks(data, _ENCODINGS[-1]))


def _iter_file_batches(files: pa.Array) -> Iterator[list[pa.Buffer | None]]:
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(data := file.as_buffer())
        batch_bytes += len(data or b"")
        if batch_bytes >= _PIECE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decode_file_batch(piece: list[pa.Buffer | None]) -> pa.Array:
    chunks, offsets = [], [0]
    for data in piece:
        decoded = [] if data is None else _decode_file(data)
        chunks += decoded
        offsets.append(offsets[-1] + sum(map(len, decoded)))
    lines = pa.chunked_array(chunks, pa.string()).combine_chunks()
    return pa.ListArray.from_arrays(
        offsets, lines, mask=pa.array(data is None for data in piece)
    )


def _lines_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for files in batches:
        yield from map(_decode_file_batch, _iter_file_batches(files))
