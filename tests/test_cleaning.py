"""Tests for data cleaning and data quality reports. All invalid values are synthetic."""

from datetime import datetime

from shelfspark import schemas
from shelfspark.operators import cleaning
from tests.support.builders import (
    line,
    lines,
    make_six_product_lines,
    table,
    make_text_line,
    make_text_lines_df,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


def collect_coerced_values(column: str, values) -> list:
    raw_df = make_text_lines_df(
        *(
            make_text_line(station=f"{n:02d}", **{column: v})
            for n, v in enumerate(values)
        )
    )
    return [
        row[column]
        for row in cleaning.coerce_types(raw_df).orderBy("station").collect()
    ]


def test_parses_numbers_strictly(spark):
    valid = {"2": 2, "\t+2.\u00a0": 2, ".5": 0.5, "-1E3": -1000, "1.500": 1.5, "2\n": 2}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x10",
        "1e",
        "+ 1",
        "\u0662",
        "2.0.0",
        None,
    ]
    assert collect_coerced_values("quantity", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 11,
    ]


def test_parses_timestamps_strictly(spark):
    invalid = [
        "2025",
        "2025-01-02",
        "2025-01-02T08:00:00",
        "2025-02-29 08:00:00",
        "NaT",
        None,
    ]
    invalid += ["2025-01-02 24:00:00", "2025-01-02 08:00:60", "2025-01-02 08:00:00+07"]
    actual = collect_coerced_values(
        "transaction_datetime", [" 2025-03-30 02:30:00\t", *invalid]
    )
    assert actual == [datetime(2025, 3, 30, 2, 30), *[None] * 9]


def test_excise_flag_is_true_only_for_true_yes_or_1(spark):
    flags = {
        "True": True,
        " YES\t": True,
        "1": True,
        "y": False,
        "1.0": False,
        "False": False,
        None: False,
    }
    raw_df = make_text_lines_df(
        *(make_text_line(station=flag, is_excise=flag) for flag in flags)
    )
    assert (
        dict(collect_tuples(cleaning.clean_lines(raw_df, 2025), "station", "is_excise"))
        == flags
    )


def dirty_lines():
    return make_text_lines_df(
        make_text_line(),
        make_text_line(
            quantity="+1.0", product_name=" NAME 0100\t", line_discount="-0"
        ),
        make_text_line(product_name="\t\u3000"),
        make_text_line(transaction_uid=None, quantity="0"),
        make_text_line(quantity="0", unit_price="-1"),
        make_text_line(quantity="0", unit_price="-1"),
        make_text_line(line_total="-1", transaction_datetime="2024-12-31 23:59:59"),
        make_text_line(transaction_datetime="2026-01-01 00:00:00", source_file=None),
        make_text_line(quantity="0.5", line_total="0", line_discount=None),
        make_text_line(quantity="0.7", line_total="0", line_discount="junk"),
    )


def test_report_counts_each_row_under_first_failed_rule(spark):
    assert collect_tuples(cleaning.cleaning_report(dirty_lines(), 2025)) == [
        (10, 2, 2, 1, 1, 1, 3)
    ]
    assert_rows_equal(
        cleaning.cleaning_report_by_file(dirty_lines(), 2025),
        [
            ("02-20250102.TXT", 9, 2, 2, 1, 1, 0, 3, False),
            (None, 1, 0, 0, 0, 0, 1, 0, True),
        ],
    )


def test_truncates_quantities_after_deduplication_and_validation(spark):
    clean_df = cleaning.clean_lines(dirty_lines(), 2025).select(
        "quantity", "line_total", "line_discount"
    )
    assert_rows_equal(clean_df, [(1, 1000.0, 0.0), (0, 0.0, None), (0, 0.0, None)])


def test_rejected_rows_preserve_raw_values(spark):
    rejected_df = cleaning.rejected_lines(dirty_lines(), 2025).select(
        "reason", "quantity", "product_name"
    )
    assert_rows_equal(
        rejected_df,
        [
            ("duplicate", "1", "NAME 0100"),
            ("missing", "1", "\t\u3000"),
            ("missing", "0", "NAME 0100"),
            ("duplicate", "0", "NAME 0100"),
            ("invalid_quantity", "0", "NAME 0100"),
            ("invalid_price", "1", "NAME 0100"),
            ("out_of_scope_year", "1", "NAME 0100"),
        ],
    )


def test_rejects_all_duplicates_of_heavily_repeated_row(spark):
    duplicates_df = (
        make_text_lines_df(make_text_line())
        .selectExpr("*", "explode(sequence(1, 30001)) AS n")
        .drop("n")
    )
    reason_counts_df = (
        cleaning.rejected_lines(duplicates_df, 2025).groupBy("reason").count()
    )
    assert collect_tuples(reason_counts_df) == [("duplicate", 30_000)]


def test_every_required_field_is_checked(spark):
    raw_df = make_text_lines_df(
        *(make_text_line(**{name: None}) for name in schemas.LINES.names)
    )
    assert cleaning.cleaning_report(raw_df, 2025).first().missing_removed == 7


def test_typed_input_keeps_schema_without_provenance_columns(spark):
    typed_df = make_six_product_lines().drop(*schemas.PROVENANCE_COLUMNS)
    assert_tables_equal(
        cleaning.clean_lines(cleaning.clean_lines(typed_df, 2025), 2025), typed_df
    )


def test_nan_counts_as_missing(spark):
    typed_df = table([line(line_total=float("nan")), line()], schemas.FRACTIONAL_LINES)
    assert collect_tuples(cleaning.cleaning_report(typed_df, 2025)) == [
        (2, 0, 1, 0, 0, 0, 1)
    ]


def test_analysis_year_is_configurable(spark):
    assert cleaning.clean_lines(dirty_lines(), 2026).count() == 1


def test_empty_input_reports_zero_counts(spark):
    assert collect_tuples(cleaning.cleaning_report(make_text_lines_df(), 2025)) == [
        (0,) * 7
    ]
    assert (
        collect_tuples(cleaning.check_clean_lines(lines(), 2025), "n_rows", "passed")
        == [(0, True)] * 5
    )


def test_quality_checks_are_independent_and_include_duplicate_rows(spark):
    invalid_row = line(quantity=0, time="2024-01-01 00:00:00", station=None)
    assert_rows_equal(
        cleaning.check_clean_lines(
            lines(invalid_row, invalid_row, invalid_row, line(product_name="\u2003")),
            2025,
        ),
        [
            ("no_duplicates", 4, 2, False),
            ("no_missing", 4, 1, False),
            ("positive_quantity", 4, 3, False),
            ("no_negative_price", 4, 0, True),
            ("in_analysis_year", 4, 3, False),
        ],
    )
