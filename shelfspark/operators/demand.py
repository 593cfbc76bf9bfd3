"""Analyse this year's sales by stored segment to support inventory and promotion decisions.

Where the measure allows, lines are aggregated per product before joining to the segments, so the
join key is unique on both sides.
"""

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.operators import features, profiles
from shelfspark.operators.lookups import join_lookup, with_summary
from shelfspark.operators.segment_model import with_stored_cluster

# Target probability of no stockout before the next delivery, keyed by segment name.
SERVICE_LEVELS = {
    profiles.STAPLES: 0.99,
    profiles.PREMIUM: 0.95,
    profiles.LONG_TAIL: 0.8,
}


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    by_product_day = features.lines_to_ledger_entries(lines).groupBy(
        "product_code", "sale_date"
    )
    return by_product_day.agg(*sum_columns("n_lines", "units", "discounted_lines"))


def _build_trading_calendar(lines: DataFrame) -> DataFrame:
    return features.trading_calendar(
        features.by_month(features.lines_to_ledger_entries(lines))
    )


def monthly_revenue(lines: DataFrame, clustered: DataFrame) -> DataFrame:
    """Aggregate units, revenue, receipt counts and product counts per month and cluster.

    Products missing from ``clustered`` are grouped under a null cluster.
    """
    sales = lines.selectExpr(
        "trunc(transaction_datetime, 'month') AS month_start",
        *("product_code", "transaction_uid", "quantity", "line_total"),
    )
    labelled = join_lookup(
        sales, clustered.select("product_code", "cluster"), ["product_code"]
    )
    group_keys = ["month_start", "cluster"]
    products = labelled.groupBy(*group_keys, "product_code").agg(
        *named_exprs(units="sum(quantity)", revenue="sum(line_total)")
    )
    receipts = labelled.select(*group_keys, "transaction_uid").distinct()
    totals = (
        products.unionByName(receipts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *sum_columns("units", "revenue"),
            *named_exprs(
                n_receipts="count(transaction_uid)", n_products="count(product_code)"
            ),
        )
    )
    month_total_expr = "sum(revenue) OVER (PARTITION BY month_start)"
    return with_expr_columns(
        totals, revenue_share=f"try_divide(revenue, {month_total_expr})"
    )


def daily_sales(lines: DataFrame, clustered: DataFrame) -> DataFrame:
    """Aggregate line counts, units, revenue and discount per day, station and cluster."""
    measures = ("n_lines", "units", "revenue", "discount")
    sales = features.lines_to_ledger_entries(lines, by=["station"]).select(
        "sale_date", "station", "product_code", *measures
    )
    return (
        join_lookup(
            sales, clustered.select("product_code", "cluster"), ["product_code"]
        )
        .groupBy("sale_date", "station", "cluster")
        .agg(*sum_columns(*measures))
    )


def delisting_shortlist(
    lines: DataFrame, clustered: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return the inactive products in each group's slowest-selling cluster.

    A product is inactive if it has not sold for at least ``idle_days``, or has no sales at all.
    """
    slowest_clusters = (
        clustered.groupBy("segment_group", "cluster")
        .agg(*named_exprs(mean_units="sum(total_quantity_sold) / count(*)"))
        .groupBy("segment_group")
        .agg(*named_exprs(cluster="min(struct(mean_units, cluster)).cluster"))
    )
    ledger = features.lines_to_ledger_entries(lines)
    sales = ledger.groupBy("product_code").agg(
        *sum_columns("units", "revenue"), *named_exprs(last_sale="max(sale_date)")
    )
    candidates = clustered.join(
        F.broadcast(slowest_clusters), ["segment_group", "cluster"]
    ).join(sales, "product_code", "left")
    return (
        with_summary(
            candidates, ledger.agg(*named_exprs(last_trading_day="max(sale_date)"))
        )
        .select(
            *("product_code", "product_name", "segment_group", "cluster"),
            *named_exprs(
                units="zeroifnull(units)",
                revenue="zeroifnull(revenue)",
                last_sale="last_sale",
                recency_days="BIGINT(datediff(last_trading_day, last_sale))",
            ),
        )
        .filter(f"last_sale IS NULL OR recency_days >= {idle_days:d}")
    )


def daily_demand(lines: DataFrame, clustered: DataFrame) -> DataFrame:
    """Compute each product's mean, stddev, 95th percentile and maximum of units per trading day.

    Days without a sale count as 0 but are never materialized: they are implicit leading zeros in
    the sorted values. Each product's array holds at most one value per calendar day.
    """
    sales = (
        _aggregate_daily_totals(lines)
        .groupBy("product_code")
        .agg(
            *named_exprs(
                sorted_units="sort_array(collect_list(nullif(units, 0)))",
                units="sum(units)",
                max_units="max(units)",
            )
        )
    )
    demand_stats = with_expr_columns(
        with_summary(sales, _build_trading_calendar(lines)),
        mean_units="units / trading_days",
        zero_days="BIGINT(trading_days - size(sorted_units))",
        position="0.95D * (trading_days - 1)",
    )
    sum_of_squares_expr = """aggregate(sorted_units, zero_days * power(mean_units, 2),
                           (so_far, one) -> so_far + power(one - mean_units, 2))"""
    lower, upper = (
        f"zeroifnull(get(sorted_units, INT({round_fn}(position) - zero_days)))"
        for round_fn in ("floor", "ceil")
    )
    return with_stored_cluster(demand_stats, clustered).selectExpr(
        "product_code",
        "cluster",
        "mean_units",
        f"sqrt({sum_of_squares_expr} / trading_days) AS std_units",
        f"{lower} + ({upper} - {lower}) * (position - floor(position)) AS p95_units",
        "max_units",
        "zero_days",
    )


def current_lead_times(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's ``lead_days`` from its latest valid quote as of the last trading day.

    Ties on ``valid_from`` resolve to the longest lead time, since a stockout is the costliest risk.
    """
    is_effective = "lead_time_days > 0 AND valid_from <= last_trading_day"
    by_product = (
        with_summary(quotes, _build_trading_calendar(lines))
        .filter(is_effective)
        .groupBy("product_code")
    )
    return by_product.agg(
        *named_exprs(lead_days="max(struct(valid_from, lead_time_days)).lead_time_days")
    )


def reorder_points(
    lines: DataFrame,
    clustered: DataFrame,
    quotes: DataFrame,
    default_lead_days: int = 7,
    service_levels: Mapping[str, float] = SERVICE_LEVELS,
) -> DataFrame:
    """Compute each product's reorder point: lead time demand plus safety stock.

    Lead times come from supplier ``quotes``, falling back to ``default_lead_days``. Safety stock
    assumes independent daily demand with a normally distributed sum, and staples have the highest
    service level. Products without a segment are treated as long tail.
    """
    segment_names = profiles.name_segments(clustered).select("cluster", "segment_name")
    enriched_demand = (
        join_lookup(daily_demand(lines, clustered), segment_names, ["cluster"])
        .join(current_lead_times(quotes, lines), "product_code", "left")
        .fillna({"segment_name": profiles.LONG_TAIL, "lead_days": default_lead_days})
    )
    z_scores = {
        name: NormalDist().inv_cdf(level) for name, level in service_levels.items()
    }
    safety_stock = (
        profiles.map_segment_name(z_scores) * F.col("std_units") * F.sqrt("lead_days")
    )
    return enriched_demand.withColumn("safety_stock", safety_stock).selectExpr(
        "product_code",
        "cluster",
        "segment_name",
        "lead_days",
        "mean_units * lead_days AS lead_time_demand",
        "safety_stock",
        "ceil(round(mean_units * lead_days + safety_stock, 9)) AS reorder_point",
    )


def promotion_response(lines: DataFrame, clustered: DataFrame) -> DataFrame:
    """Compare mean units on promotion and non-promotion days, for products that have both.

    A day is a promotion day for a product if more than half of its lines are discounted.
    """
    daily_totals = with_expr_columns(
        _aggregate_daily_totals(lines), promoted="2 * discounted_lines > n_lines"
    )
    promo_stats = daily_totals.groupBy("product_code").agg(
        *named_exprs(
            promo_days="count_if(promoted)",
            plain_days="count_if(NOT promoted)",
            promo_units="avg(units) FILTER (WHERE promoted)",
            plain_units="avg(units) FILTER (WHERE NOT promoted)",
        )
    )
    comparable_products = promo_stats.filter("promo_days > 0 AND plain_days > 0")
    return with_stored_cluster(comparable_products, clustered).selectExpr(
        "product_code",
        "cluster",
        "* EXCEPT (product_code, cluster)",
        "try_divide(promo_units, plain_units) AS uplift",
    )


def seasonality(lines: DataFrame) -> DataFrame:
    """Return sales and a seasonal index for every product in every trading month.

    The index is the month's units divided by the product's mean monthly units.
    """
    monthly_series = (
        features.monthly_totals(
            features.by_month(features.lines_to_ledger_entries(lines))
        )
        .groupBy("product_code")
        .agg(
            *named_exprs(
                all_units="sum(units)",
                by_month="""map_from_entries(collect_list(
                    struct(month_start, struct(units, revenue, weekend_units, n_days))))""",
            )
        )
    )
    product_months = features.with_trading_months(monthly_series, lines).selectExpr(
        "*", "explode(trading_months) AS month_start"
    )
    return with_expr_columns(product_months, sold="by_month[month_start]").select(
        "product_code",
        "month_start",
        *named_exprs(
            units="zeroifnull(sold.units)",
            revenue="zeroifnull(sold.revenue)",
            weekend_units="zeroifnull(sold.weekend_units)",
            active_days="zeroifnull(sold.n_days)",
            seasonal_index="try_divide(zeroifnull(sold.units), all_units / size(trading_months))",
        ),
    )
