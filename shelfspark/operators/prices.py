"""Reconstruct shelf price history from point-of-sale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.operators import features
from shelfspark.operators.segment_model import with_stored_cluster


def build_price_history(lines: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return one row per product and price period (SCD Type 2), with units sold per trading day.

    The daily shelf price is the unit price on the most lines, with ties going to the highest.
    Each period ends the day before the next starts; the last ends on the final trading day. Lines
    are aggregated by day first, which limits each window partition to one row per day, even for
    best sellers.
    """
    entries = features.lines_to_ledger_entries(lines, by=["unit_price"])
    daily_prices = (
        entries.groupBy("product_code", "sale_date", "unit_price")
        .agg(*sum_columns("n_lines", "units", "revenue"))
        .repartition("product_code")
        .groupBy("product_code", "sale_date")
        .agg(
            *named_exprs(shelf_price="max(struct(n_lines, unit_price)).unit_price"),
            *sum_columns("units", "revenue"),
        )
    )
    day_window, period_window = (
        f"OVER (PARTITION BY product_code ORDER BY {date_col})"
        for date_col in ("sale_date", "valid_from")
    )
    period_starts = with_expr_columns(
        daily_prices,
        start=f"if(shelf_price <=> lag(shelf_price) {day_window}, NULL, sale_date)",
    )
    periods = (
        with_expr_columns(period_starts, valid_from=f"max(start) {day_window}")
        .groupBy("product_code", "valid_from", "shelf_price")
        .agg(*sum_columns("units", "revenue"))
    )
    price_history = with_expr_columns(
        periods,
        next_start=f"lead(valid_from) {period_window}",
        price_ratio=f"try_divide(shelf_price, lag(shelf_price) {period_window})",
    )
    trading_calendar = entries.agg(F.sort_array(F.collect_set("sale_date"))).scalar()
    n_days_expr = """coalesce(array_position(calendar, next_start), size(calendar) + 1)
                - array_position(calendar, valid_from)"""
    return (
        with_stored_cluster(price_history, clustered)
        .withColumn("calendar", trading_calendar)
        .selectExpr(
            "product_code",
            "valid_from",
            "coalesce(date_sub(next_start, 1), element_at(calendar, -1)) AS valid_to",
            *("cluster", "shelf_price", "price_ratio", "units", "revenue"),
            f"units / ({n_days_expr}) AS units_per_day",
        )
    )
