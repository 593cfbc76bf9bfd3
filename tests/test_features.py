"""Tests for product features against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import features
from tests.support.builders import line, lines, make_six_product_lines
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


def test_computes_all_product_feature_columns(spark):
    assert_rows_equal(
        features.product_features(make_six_product_lines()),
        [
            (
                "A",
                "NAME A",
                8,
                8000,
                2,
                1e3,
                4.0,
                4e3,
                1,
                0.0,
                0.0,
                0.0,
                2.0,
                0,
                0.0,
                False,
            ),
            (
                "B",
                "NAME B",
                2,
                98_000,
                2,
                49e3,
                1.0,
                49e3,
                1,
                0.0,
                0.5,
                1e3,
                2.0,
                0,
                0.0,
                True,
            ),
            (
                "C",
                "NAME C",
                1,
                2000,
                1,
                2e3,
                1.0,
                2e3,
                1,
                0.0,
                0.0,
                0.0,
                1.0,
                0,
                0.0,
                False,
            ),
            (
                "D",
                "NAME D",
                2,
                16_000,
                1,
                8e3,
                2.0,
                16e3,
                1,
                0.0,
                0.0,
                0.0,
                1.0,
                0,
                0.0,
                False,
            ),
            (
                "E",
                "NAME E",
                4,
                12_000,
                1,
                3e3,
                4.0,
                12e3,
                1,
                0.0,
                0.0,
                0.0,
                1.0,
                0,
                0.0,
                False,
            ),
            (
                "F",
                "NAME F",
                10,
                5000,
                1,
                500.0,
                10.0,
                5e3,
                1,
                0.0,
                0.0,
                0.0,
                1.0,
                0,
                0.0,
                False,
            ),
        ],
    )


def multi_month_lines():
    return lines(
        line("A", "r1", "2025-01-03 23:59:59", quantity=2),
        line("A", "r2", "2025-01-04 00:00:00", quantity=8),
        line("A", "r2", "2025-03-31 08:00:00", quantity=5),
        line("B", "r4", "2025-02-24 23:00:00", quantity=1),
        line("C", "r5", "2025-03-01 08:00:00", quantity=0),
    )


def test_temporal_features_skip_months_without_sales(spark):
    assert_rows_equal(
        features.compute_temporal_features(multi_month_lines()),
        [("A", 3, 1 / 3, 0, 8 / 15), ("B", 1, 0.0, 35, 0.0), ("C", 1, 0.0, 30, 0.0)],
    )


def test_month_end_features_are_cumulative_and_count_distinct_receipts(spark):
    january_features = (10, 10_000, 2, 1e3, 5.0, 5e3, 2, 0.0)
    assert_rows_equal(
        features.month_end_features(multi_month_lines()),
        [
            ("A", date(2025, 1, 31), *january_features),
            ("A", date(2025, 2, 28), *january_features),
            ("A", date(2025, 3, 31), 15, 15_000, 2, 1e3, 7.5, 7.5e3, 3, 1 / 3),
            ("B", date(2025, 2, 28), 1, 1000, 1, 1e3, 1.0, 1e3, 1, 0.0),
            ("B", date(2025, 3, 31), 1, 1000, 1, 1e3, 1.0, 1e3, 1, 0.0),
            ("C", date(2025, 3, 31), 0, 0, 1, None, 0.0, 0.0, 1, 0.0),
        ],
    )


def test_monthly_aggregation_distinguishes_years(spark):
    sales_df = lines(
        line(time="2024-05-06 08:00:00"), line(time="2025-05-06 08:00:00", quantity=3)
    )
    assert collect_tuples(
        features.compute_temporal_features(sales_df), "active_days", "monthly_cv"
    ) == [(2, 0.5)]


def test_aggregation_handles_name_variants_flags_discounts_and_duplicates(spark):
    sales_df = lines(
        line(product_name="teh", line_discount=None),
        line(product_name="teh", line_discount=None),
        line(product_name="Teh", line_discount=-50, is_excise=True),
        line(product_name="Teh", line_discount=200, receipt="r2"),
        line(product_name="AIR"),
        line("100", line_discount=None),
    )
    assert_rows_equal(
        features.aggregate_products(sales_df),
        [
            ("0100", "Teh", 5, 5000, 2, 150, 1, 5, True, 1e3),
            ("100", "NAME 100", 1, 1000, 1, 0, 0, 1, False, 1e3),
        ],
    )
    assert_rows_equal(
        features.name_variants(sales_df).select(
            "product_name", "line_share", "is_dominant"
        ),
        [("teh", 0.4, False), ("Teh", 0.4, True), ("AIR", 0.2, False)],
    )


def test_accepts_string_timestamps_and_flags(spark):
    typed_df = make_six_product_lines().union(
        lines(line(time="2025-02-01 23:59:59.999999"))
    )
    string_df = typed_df.withColumns(
        {
            name: typed_df[name].cast("string")
            for name in ("transaction_datetime", "is_excise")
        }
    )
    assert_tables_equal(
        features.product_features(string_df), features.product_features(typed_df)
    )


@pytest.mark.parametrize("time", ["NaT", "2025-02-30 08:00:00", None])
def test_unparseable_timestamp_in_clean_line_raises(spark, time):
    sales_df = lines(line()).withColumn(
        "transaction_datetime", F.lit(time).cast("string")
    )
    with pytest.raises(
        Exception, match="transaction_datetime of a clean line cannot be read"
    ):
        features.product_features(sales_df).collect()


def test_monthly_cv_is_exactly_zero_for_large_constant_sales(spark):
    units = 3 * 10**17
    sales_df = lines(
        *(
            line(time=f"2025-0{month}-01 08:00:00", quantity=units, unit_price=1)
            for month in (1, 2, 3)
        )
    )
    assert collect_tuples(
        features.compute_temporal_features(sales_df), "monthly_cv"
    ) == [(0.0,)]


def test_retracted_ledger_entries_do_not_affect_features(spark):
    sales_df = multi_month_lines()
    retracted_df = features.build_ledger(
        lines(
            *[line("A", "r9", "2025-12-06 08:00:00", product_name="!", is_excise=True)]
            * 9,
            line("Z"),
        )
    )
    ledger_df = (
        features.build_ledger(sales_df)
        .union(retracted_df)
        .union(features.negate_ledger(retracted_df))
    )
    monthly_df = features.aggregate_ledger_by_month(
        features.consolidate_ledger(ledger_df)
    )
    assert_tables_equal(
        features.features_from_months(monthly_df), features.product_features(sales_df)
    )


def test_revenue_ranking_breaks_ties_by_product_code(spark):
    sales_df = lines(
        line("3", quantity=2),
        line("2"),
        line("10"),
        line("10", quantity=0, receipt="r2"),
    )
    assert_rows_equal(
        features.rank_top_products_by_revenue(sales_df, 2),
        [(1, "3", "NAME 3", 2, 2000, 1), (2, "10", "NAME 10", 1, 1000, 2)],
    )


def test_empty_input_returns_no_products(spark):
    for transform in (
        features.product_features,
        features.month_end_features,
        features.name_variants,
    ):
        assert transform(lines()).count() == 0
