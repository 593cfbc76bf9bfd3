"""Tests for log folder audits. All receipts, including malformed ones, are synthetic."""

from datetime import date, datetime

from shelfspark.operators import log_audit, parsing, profiling
from tests.support.builders import (
    make_log_files_df,
    header,
    item,
    make_log_bytes,
    make_single_log_df,
    make_discount_line,
)
from tests.support.compare import assert_rows_equal, collect_tuples


def test_file_inventory_lists_every_file(spark):
    log_bytes = make_log_bytes(item(), header(), item(), "", header())
    result_df = log_audit.file_inventory(
        make_log_files_df(
            {
                "01-a.TXT": log_bytes,
                "2.TXT": b"",
                "3.TXT": b"\xe9\n\n",
                "4.TXT": b"\x90",
                "x.bak": b"ab",
            }
        )
    )
    assert_rows_equal(
        result_df,
        [
            ("01-a.TXT", True, len(log_bytes), "01", "utf-8", 7, 2, 1),
            ("2.TXT", True, 0, "2", "utf-8", 0, 0, 0),
            ("3.TXT", True, 3, "3", "cp1252", 2, 0, 0),
            ("4.TXT", True, 1, "4", "latin-1", 1, 0, 0),
            ("x.bak", False, 2, None, None, None, None, None),
        ],
    )


def test_lines_are_numbered_and_classified(spark):
    log_df = make_single_log_df(
        make_discount_line("7"),
        header("A"),
        item(),
        "",
        header("B", "31-02-25/10:00:00"),
        "x",
    )
    timestamp = datetime(2025, 1, 2, 7, 41, 8)
    assert_rows_equal(
        log_audit.classify_lines(log_df).drop("source_file", "line"),
        [
            (1, "promotion", None, None, 7),
            (2, "header", "A", timestamp, None),
            (3, "other", "A", timestamp, None),
            (4, "quantity", "A", timestamp, 5000),
            (5, "other", "A", timestamp, None),
            (6, "header", "B", None, None),
            (7, "other", "B", None, None),
        ],
    )


def test_skipped_lines_report_first_matching_reason(spark):
    quantity_line = " # 1 5 0 5"
    lines_and_reasons = [
        (quantity_line, "no_header"),
        (make_discount_line(), "unclaimed_promotion"),
        (header() + make_discount_line(), None),
        (make_discount_line(), "unclaimed_promotion"),
        ("1 TEH", None),
        (quantity_line, None),
        (" # 1,5 5 0 5", "malformed_quantity"),
        ("#" + make_discount_line(), None),
        (quantity_line, "no_name"),
        (make_discount_line(), "unclaimed_promotion"),
    ]
    result_df = log_audit.skipped_lines(
        make_single_log_df(*(text for text, _ in lines_and_reasons))
    )
    assert_rows_equal(
        result_df.drop("source_file"),
        [
            (line_no, reason, text)
            for line_no, (text, reason) in enumerate(lines_and_reasons, 1)
            if reason
        ],
    )


def test_first_items_are_in_file_and_line_order(spark):
    codes_by_path = {"a.TXT": "56", "B.TXT": "", "C.TXT": "9812"}
    result_df = log_audit.get_first_items(
        make_log_files_df(
            {
                path: make_log_bytes(header(), *map(item, codes))
                for path, codes in codes_by_path.items()
            }
        )
    )
    assert_rows_equal(
        result_df.select("row_no", "product_code"), list(enumerate("98125", 1))
    )


def test_receipts_are_reconciled_with_their_first_total(spark):
    log_df = make_single_log_df(
        *(
            "TOTAL : 1",
            header("A"),
            item(),
            make_discount_line(),
            "TOTAL BELANJA : 4.500",
            "TOTAL : 9",
        ),
        *(header("A"), "TOTAL : -2.000"),
        *(header("B"), item(), "SUBTOTAL : 5.000"),
    )
    assert_rows_equal(
        log_audit.reconcile_totals(log_df).drop("source_file"),
        [
            (2, "A", 1, 4500, 4500, 0, "ok"),
            (8, "A", 0, 0, -2000, -2000, "mismatch"),
            (10, "B", 1, 5000, None, None, "no_total"),
        ],
    )


def test_missing_days_reports_gaps_between_daily_logs(spark):
    file_stems = [
        "01-20250226",
        "01-20250303",
        "01-20250304",
        "1-20250228",
        "01-20250230",
        "01-20260101",
    ]
    logs = {f"{stem}.TXT": b"x" for stem in file_stems} | {
        "01-20250301.TXT": b"",
        "01-20250302.txt": b"x",
    }
    result_df = log_audit.missing_days(make_log_files_df(logs), 2025)
    assert collect_tuples(result_df) == [
        ("01", date(2025, 2, 27), date(2025, 3, 2), 4, 1)
    ]


def test_duplicate_receipts_match_on_code_and_timestamp_across_files(spark):
    undated_receipt = (header("C", "99-99-99/00:00:00"), item())
    logs = {
        "A.TXT": make_log_bytes(
            header("R"),
            item(),
            header("S"),
            item(),
            header("S"),
            item(),
            *undated_receipt,
        ),
        "B.TXT": make_log_bytes(
            header("R"), item(price=7), item(price=7), *undated_receipt
        ),
        "C.TXT": make_log_bytes(
            header("R"), item(price=1), header("S", "03-01-25/07:41:08"), item()
        ),
    }
    result_df = log_audit.copied_receipts(parsing.parse_items(make_log_files_df(logs)))
    assert collect_tuples(result_df) == [
        ("R", datetime(2025, 1, 2, 7, 41, 8), 3, "A.TXT", 3, 15)
    ]


def test_stage_summary_reports_counts_before_and_after_cleaning(spark):
    logs = {
        "A.TXT": make_log_bytes(
            header("R"), item("01"), item("01"), item("1"), item("2", units=0)
        ),
        "B.TXT": make_log_bytes(
            header("R", "01-01-24/10:00:00"),
            item(),
            header("S", "00-00-00/00:00:00"),
            item(),
        ),
    }
    assert_rows_equal(
        profiling.summarise_stages(parsing.parse_items(make_log_files_df(logs)), 2025),
        [("parsed", 6, 2, 3, 4, 2), ("clean", 2, 1, 1, 2, 1)],
    )
    assert_rows_equal(
        profiling.summarise_stages(parsing.parse_items(make_single_log_df("x")), 2025),
        [("parsed", 0, 0, 0, 0, 0), ("clean", 0, 0, 0, 0, 0)],
    )
