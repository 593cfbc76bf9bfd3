"""Tests for parsing log bytes into items. All receipts, including malformed ones, are synthetic."""

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.functions import receipt_text
from shelfspark.functions.text import _lines_of, decode_lines
from shelfspark.operators import parsing
from shelfspark.sources.tables import read_table
from tests.support.builders import (
    make_log_files_df,
    header,
    item,
    make_log_bytes,
    make_single_log_df,
    make_discount_line,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


def collect_parsed_items(logs_df, *columns):
    return collect_tuples(
        parsing.located_items(logs_df).orderBy("source_file", "line_no"), *columns
    )


def test_parse_items_returns_one_row_per_item(spark):
    log_df = make_single_log_df(
        "====== BUKA KASIR ======",
        header("S1/00007/1/ANA", "02-01-25/07:45:37"),
        "-" * 40,
        item("0071", "KRETEK 16'S **", units=2, price=36_000),
        item("0072", "MINYAK 2L", price=39_100, discount=100),
        make_discount_line("1.600"),
        "TOTAL : 109.400",
    )
    uid = "02-20250102.TXT::S1/00007/1/ANA"
    receipt_fields = (
        "02-20250102.TXT",
        "02",
        "S1/00007/1/ANA",
        uid,
        datetime(2025, 1, 2, 7, 45, 37),
    )
    assert_rows_equal(
        parsing.parse_items(log_df),
        [
            (*receipt_fields, "0071", "KRETEK 16'S", 2, 36_000, 72_000, 0, True),
            (*receipt_fields, "0072", "MINYAK 2L", 1, 39_100, 37_400, 1700, False),
        ],
    )


def test_parse_amount_strips_thousands_separators(spark):
    cases = {
        "5.000": 5000,
        "0": 0,
        "-": 0,
        "...": 0,
        "-1.500": -1500,
        "0.0.7": 7,
        "9" * 19: None,
    }
    cases[f"{2**63 - 1:,}".replace(",", ".")] = 2**63 - 1
    amounts_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert (
        dict(
            amounts_df.select(
                "text", receipt_text.parse_amount(F.col("text"))
            ).collect()
        )
        == cases
    )


def test_item_requires_header_and_immediately_preceding_name_line(spark):
    name_line, quantity_line = item("3").split("\n")
    log_df = make_single_log_df(
        item("1"),
        header(),
        quantity_line,
        item("2"),
        quantity_line,
        name_line,
        "",
        quantity_line,
        item("4"),
    )
    assert collect_parsed_items(log_df, "product_code") == [("2",), ("4",)]


def test_promotions_accumulate_until_next_header_or_quantity_line(spark):
    log_df = make_single_log_df(
        header(),
        *(
            item("1"),
            make_discount_line("4.000"),
            "noise",
            make_discount_line("2.000") + make_discount_line("9"),
        ),
        *(item("2"), "  # -1 5.000 0 -5.000", make_discount_line("7")),
        *(item("3"), "", "  # 1 1 0 1", make_discount_line()),
        *(item("4"), header(), make_discount_line()),
    )
    assert collect_parsed_items(log_df, "line_total", "line_discount") == [
        (-1000, 6000),
        (4993, 7),
        (5000, 0),
        (5000, 0),
    ]


def test_line_can_be_parsed_as_both_name_and_promotion(spark):
    log_df = make_single_log_df(
        header() + make_discount_line(),
        item("1"),
        item("2", make_discount_line().strip()),
    )
    assert collect_parsed_items(log_df, "product_code", "line_discount") == [
        ("1", 500),
        ("2", 0),
    ]


def test_header_timestamps_are_parsed_or_null_if_invalid(spark):
    cases = {
        "31-12-68/23:59:59": datetime(2068, 12, 31, 23, 59, 59),
        "01-01-69/00:00:00": datetime(1969, 1, 1),
        "30-03-25/02:30:00": datetime(2025, 3, 30, 2, 30),
        "29-02-25/10:00:00": None,
        "01-01-25/24:00:00": None,
        "01-01-25/10:00:60": None,
        "00-00-00/00:00:00": None,
    }
    log_df = make_single_log_df(
        *(f"{header(stamp=raw_timestamp)}\n{item()}" for raw_timestamp in cases)
    )
    assert collect_parsed_items(log_df, "transaction_datetime") == [
        (timestamp,) for timestamp in cases.values()
    ]


def test_only_one_trailing_excise_marker_is_removed(spark):
    cases = {
        "A **\u00a0": ("A", True),
        "B****": ("B**", True),
        "**": ("", True),
        "** C": ("** C", False),
    }
    log_df = make_single_log_df(header(), *(item(name=name) for name in cases))
    assert collect_parsed_items(log_df, "product_name", "is_excise") == list(
        cases.values()
    )


def test_accepts_unicode_whitespace_but_only_ascii_digits(spark):
    log_df = make_single_log_df(
        header(),
        item("1").replace(" ", "\u2003"),
        item("\u0663"),
        item("2").replace("1", "\u0661"),
    )
    assert collect_parsed_items(log_df, "product_code", "product_name") == [
        ("1", "TEH\u2003BOTOL")
    ]


def test_encoding_is_detected_per_file(spark):
    text = f"{header()}\n{item(name='CAFÉ… €')}\n"
    logs_df = make_log_files_df(
        {
            "1.TXT": text.encode("utf-8"),
            "2.TXT": text.encode("cp1252"),
            "3.TXT": text.replace("…", "").encode("cp1252") + b"\x81",
            "4.TXT": text.encode("cp1252") + b"\x81",
            "5.TXT": text.encode("utf-8-sig"),
        }
    )
    # Latin-1 decodes the ellipsis byte as a line break, and a BOM stops the first header matching.
    assert collect_parsed_items(logs_df, "station", "product_name") == [
        ("1", "CAFÉ… €"),
        ("2", "CAFÉ… €"),
        ("3", "CAFÉ \x80"),
    ]


def test_splits_on_all_line_terminators(spark):
    terminators = ["\r\n", *"\n\r\v\f\x1c\x1d\x1e\x85\u2028\u2029"]
    text = f"{header()}\n{item()}"
    logs_df = make_log_files_df(
        {
            f"{n}.TXT": text.replace("\n", eol).encode()
            for n, eol in enumerate(terminators)
        }
    )
    assert collect_parsed_items(logs_df, "line_no") == [(3,)] * len(terminators)


def test_decoding_peak_memory_is_under_half_the_batch_size():
    batch = pa.array([make_log_bytes(header(), *[item()] * 500)] * 1_000)
    tracemalloc.start()
    try:
        chunk_stats = [(len(chunk), chunk.nbytes) for chunk in _lines_of(iter([batch]))]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    row_counts, chunk_sizes = zip(*chunk_stats, strict=True)
    assert sum(row_counts) == len(batch)
    assert peak_bytes + max(chunk_sizes) < batch.nbytes / 2


def test_decoding_does_not_materialise_large_log_as_python_strings():
    batch = pa.array([make_log_bytes(header(), *[item()] * 500_000)])
    tracemalloc.start()
    try:
        (decoded,) = _lines_of(iter([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded.value_lengths().to_pylist() == [1_000_001]
    assert peak_bytes < batch.nbytes / 2


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 1000])
def test_decoded_lines_are_independent_of_chunk_boundaries(monkeypatch, piece_bytes):
    monkeypatch.setattr("shelfspark.functions.text._PIECE_BYTES", piece_bytes)
    valid_utf8 = "\ufeffÉ€\r\n\r\r\n\n\ra\v\f\x1c\x85\u2028b\0c".encode() * 600
    # Only the final byte triggers the fallback to another encoding.
    encoding_by_suffix = {
        b"": "utf-8",
        b"\r": "utf-8",
        b"\xc3": "cp1252",
        b"\x81": "latin-1",
    }
    batch = pa.array(
        [None, b"", *(valid_utf8 + suffix for suffix in encoding_by_suffix)]
    )
    expected = [
        (valid_utf8 + suffix).decode(encoding).splitlines()
        for suffix, encoding in encoding_by_suffix.items()
    ]
    assert pa.chunked_array(_lines_of(iter([batch]))).to_pylist() == [
        None,
        [],
        *expected,
    ]


def test_chunked_decoding_preserves_file_boundaries(spark):
    line_counts = [3, 300_000, 0, 90_000, 90_000, 90_000, 1]
    expected = {n: [f"É {n}"] * line_count for n, line_count in enumerate(line_counts)}
    rows = [(n, "\n".join(lines).encode("cp1252")) for n, lines in expected.items()]
    logs_df = spark.createDataFrame(
        [*rows[:2], (9, None), *rows[2:]], "n INT, content BINARY"
    )
    decoded_df = logs_df.coalesce(1).select("n", decode_lines("content").alias("lines"))
    assert dict(collect_tuples(decoded_df)) == expected | {9: None}


def test_ignores_non_log_files_and_parses_each_log_independently(spark):
    log_bytes = make_log_bytes(header("R"), item())
    ignored_files = dict.fromkeys(["a.txt", "a.TXT.BAK", "old/a.TXT"], log_bytes)
    logs = {
        "01-x-y.TXT": log_bytes,
        "02.TXT": make_log_bytes(make_discount_line(), item()),
        "K 1%.TXT": log_bytes,
    }
    files_df = make_log_files_df(ignored_files | logs | {"03.TXT": b""})
    assert collect_parsed_items(
        files_df, "station", "transaction_uid", "line_total"
    ) == [
        ("01", "01-x-y.TXT::R", 5000),
        ("K 1%", "K 1%.TXT::R", 5000),
    ]


def test_long_receipts_and_long_lines_are_not_truncated(spark):
    long_name = "A" + " " * 200_000 + "B"
    log_df = make_single_log_df(
        header(), *[item()] * 50_000, "#" + " " * 200_000, item("9", long_name)
    )
    stats = (
        parsing.parse_items(log_df)
        .selectExpr("count(*)", "max(length(product_name))")
        .first()
    )
    assert tuple(stats) == (50_001, len(long_name))


def test_line_items_round_trip_through_receipt_text(spark, data_dir):
    compared_columns = [
        "transaction_datetime",
        "product_code",
        "quantity",
        "unit_price",
        "line_total",
        "is_excise",
    ]
    lines_df = read_table(spark, data_dir, "pos_lines").withColumn(
        "transaction_datetime",
        F.expr("CAST(left(STRING(transaction_datetime), 19) AS TIMESTAMP_NTZ)"),
    )
    receipt_expr = F.expr(
        r"""format_string(': %s R\r\n%s NAME%s\r\n # %d %d 0 %d\r\nPotongan : 1 x -5 -5',
            regexp_replace(STRING(transaction_datetime), '^..(..)-(..)-(..) ', '$3-$2-$1/'),
            product_code, if(is_excise, ' **', ''), quantity, unit_price, line_total + 5)"""
    )
    logs_df = lines_df.groupBy(
        F.expr("concat(DATE(transaction_datetime), '.TXT') AS path")
    ).agg(
        F.array_join(F.collect_list(receipt_expr), "\r\n")
        .cast("binary")
        .alias("content")
    )
    assert_tables_equal(
        parsing.parse_items(logs_df).select(*compared_columns),
        lines_df.select(*compared_columns),
    )


def test_require_items_raises_without_logs_or_items(spark):
    with pytest.raises(FileNotFoundError, match="no log"):
        parsing.require_items(
            make_log_files_df({"a.txt": make_log_bytes(header(), item())})
        )
    with pytest.raises(ValueError, match="No log holds an item"):
        parsing.require_items(make_single_log_df(item(), header()))
