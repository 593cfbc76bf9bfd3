"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record (JSON with its WARC and HTTP headers, digests, title
and links) and, if it contains text, a ``conversion`` record with that text. Both reference the
response via ``WARC-Refers-To``. Reading, deriving and writing are map-only and need no shuffle.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import frames, warc_format
from shelfspark.llm.html_text import ParsedPage, parse_html
from shelfspark.llm.warc_format import Message

# Response headers copied to derived records, mapped from source name to output name.
INHERITED_FIELDS = {
    "warc-record-id": "WARC-Refers-To",
    "warc-target-uri": "WARC-Target-URI",
    "warc-date": "WARC-Date",
    "warc-truncated": "WARC-Truncated",
    "warc-block-digest": "WARC-Source-Block-Digest",
    "warc-payload-digest": "WARC-Source-Payload-Digest",
}
# Output columns populated from the derived record's headers.
_FIELD_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
}
_COLUMNS = dict.fromkeys([*_FIELD_COLUMNS, "problem"], "string") | {"record": "binary"}
_HTML_MEDIA_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 4 << 20


def derive_records(
    records: DataFrame, max_inflated_bytes: int = 256 << 20, record_col: str = "record"
) -> DataFrame:
    """Return one row per record derived from ``record_col``, preserving the other input columns.

    ``record`` contains the serialized WARC record, and ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``block_digest`` and ``source_payload_digest`` expose its headers. IDs are
    derived from the response ID, so task retries and duplicate rows produce identical bytes. An
    empty page produces an empty conversion, and pages are never truncated. Non-response records
    are skipped.

    ``problem`` reports a digest mismatch or a body that cannot be converted, such as one that
    exceeds ``max_inflated_bytes`` when decompressed. A null or malformed record produces a single
    row in which ``problem`` is the only non-null derived column.
    """

    def derive_batches(slices: frames.Slices) -> Iterator[Sequence]:
        for (contents,) in slices:
            yield [
                [
                    _derive_from_record(raw or b"", max_inflated_bytes)
                    for raw in contents.to_pylist()
                ]
            ]

    derived_col = frames.unique_column_name(records, "derived")
    fields = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    inputs = [F.col(record_col).cast("binary")]
    schema = f"{derived_col} array<struct<{fields}>>"
    nested_df = frames.with_arrow_columns(records, inputs, derive_batches, schema).drop(
        record_col, *_COLUMNS
    )
    return nested_df.select("*", F.inline(derived_col)).drop(derived_col)


def _derive_from_record(content: bytes, max_inflated_bytes: int) -> list[dict]:
    try:
        source = warc_format.parse_record(content)
    except ValueError as error:
        return [{"problem": str(error)}]
    headers = {name.lower(): value for name, value in reversed(source.fields)}
    if headers.get("warc-type") != "response":
        return []
    if not headers.get("warc-record-id"):
        return [{"problem": "no record id"}]

    problems, page, payload = [], None, source.body
    metadata = {"warc": {"version": source.first_line, "headers": source.fields}}
    if warc_format.has_digest_mismatch(headers.get("warc-block-digest"), source.body):
        problems.append("wrong block digest")
    try:
        response = warc_format.parse_message(source.body, b"HTTP/")
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.fields,
        }
        payload = warc_format.dechunk_body(response)
        # Crawlers differ in whether they compute the payload digest before or after dechunking.
        expected_digest = headers.get("warc-payload-digest")
        if all(
            warc_format.has_digest_mismatch(expected_digest, body)
            for body in (payload, response.body)
        ):
            problems.append("wrong payload digest")
        page = _extract_page(response, max_inflated_bytes)
    except ValueError as error:
        problems.append(str(error))

    metadata["payload"] = {
        "length": len(payload),
        "digest": warc_format.digest(payload),
    }
    headers.setdefault("warc-payload-digest", metadata["payload"]["digest"])
    if page:
        metadata |= {"title": page.title, "links": page.links}
    blocks = [
        ("metadata", "application/json", json.dumps(metadata | {"problems": problems}))
    ]
    if page:
        blocks.append(("conversion", "text/plain; charset=utf-8", page.text))
    problem = "; ".join(problems) or None
    return [
        _build_derived_record(headers, *block) | {"problem": problem}
        for block in blocks
    ]


def _extract_page(response: Message, max_inflated_bytes: int) -> ParsedPage | None:
    """Parse an HTML or text response, or return None. A missing content type defaults to HTML."""
    media_type = (
        (response.get("Content-Type") or "text/html").partition(";")[0].strip().lower()
    )
    if media_type not in _HTML_MEDIA_TYPES and not media_type.startswith("text/"):
        return None
    text = warc_format.decode_text(response, max_inflated_bytes)
    return (
        parse_html(text)
        if media_type in _HTML_MEDIA_TYPES
        else ParsedPage("", text, [])
    )


def _build_derived_record(
    headers: dict[str, str], warc_type: str, media_type: str, text: str
) -> dict:
    block = text.encode(errors="replace")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{headers['warc-record-id']}#{warc_type}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        **{
            target: headers[source]
            for source, target in INHERITED_FIELDS.items()
            if source in headers
        },
        "WARC-Block-Digest": warc_format.digest(block),
        "Content-Type": media_type,
    }
    columns = {column: fields.get(field) for column, field in _FIELD_COLUMNS.items()}
    return columns | {"record": warc_format.format_record(fields.items(), block)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``path``, zero-based ``position`` and ``record``.

    A task loads each raw file into memory (Spark limits this to 2 GB) and decompresses it one
    record at a time. A corrupt file is flagged by a final row with a null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
        )
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(_iter_records(content.as_buffer())):
                    rows.append(
                        {"path": file_path, "position": position, "record": record}
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, position long, record binary")


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in stream:
            if first_line.strip():
                yield _read_record(first_line, stream)
    except (ValueError, EOFError, OSError, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    parts = [first_line]
    while parts[-1].strip(b"\r\n"):
        parts.append(stream.readline())
    remaining_bytes = warc_format.get_content_length(
        warc_format.parse_message(b"".join(parts), b"WARC/")
    )
    while remaining_bytes:
        parts.append(stream.read(min(remaining_bytes, _BATCH_BYTES)))
        if not parts[-1]:
            raise EOFError
        remaining_bytes -= len(parts[-1])
    return b"".join([*parts, warc_format.RECORD_END])


def write_warc(records: DataFrame, output_dir: str, record_col: str = "record") -> None:
    """Write the non-null records to a new directory, as one WARC file per partition.

    Each record is a separate gzip member, so readers can seek to it. Output goes through Spark's
    text writer, whose commit protocol makes retries safe, so the files are named ``*.txt``.
    """

    def compress_batches(slices: frames.Slices) -> Iterator[Sequence]:
        for (contents,) in slices:
            yield [list(map(_gzip_without_last_byte, contents.to_pylist()))]

    non_null_df = records.select(
        F.col(record_col).cast("binary").alias("record")
    ).dropna()
    compressed_df = frames.with_arrow_columns(
        non_null_df, [F.col("record")], compress_batches, "member binary"
    )
    compressed_df.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as the line separator.

    That is the most significant byte of the gzip size field. It can be nonzero for records of 16 MB
    or more, in which case an empty gzip member is appended first.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
