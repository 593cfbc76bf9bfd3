"""Aggregate clean line items to one row of sales, discount and seasonality features per product.

Features are computed from a *ledger*: rows of additive measures per product, name and day. Lines
are an unaggregated ledger. Because ledgers can be added and subtracted, the same code supports a
full build, streaming, and an incremental refresh that retracts replaced logs.

The lines are scanned twice, for measures and for receipt counts, and aggregated by product, name
and month. Totals, names and the trading calendar are all derived from that much smaller table.
Every step has a map-side combine. Only the distinct receipt count shuffles about one row per line,
and its shuffle key includes the receipt, so best sellers do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.coercion import coerce_clean_timestamp, coerce_boolean
from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.operators.lookups import with_summary
from shelfspark.operators.ranking import rank_top_n
from shelfspark.schemas import FEATURES, DAILY_PRODUCT_SALES, PRODUCTS

LEDGER_KEY = ("product_code", "product_name", "sale_date")
LEDGER_MEASURES = tuple(
    name for name in DAILY_PRODUCT_SALES.names if name not in LEDGER_KEY
)
MONTH_KEY = ("product_code", "product_name", "month_start")
MONTH_MEASURES = (*LEDGER_MEASURES, "weekend_units")

# SQL expressions over per-product totals. The coefficient of variation uses exact integer sums, so
# identical sales give bitwise identical features regardless of partitioning.
_BASE_FEATURES = {
    "total_quantity_sold": "units",
    "total_revenue": "revenue",
    "transaction_count": "receipts",
    "average_price": "try_divide(revenue, units)",
    "average_quantity_per_transaction": "try_divide(units, receipts)",
    "revenue_per_transaction": "try_divide(revenue, receipts)",
    "active_days": "n_days",
    "monthly_cv": """zeroifnull(try_divide(
        sqrt(n_months * squared_units - CAST(units AS DECIMAL(19)) * units), units))""",
}
_DESCRIPTIVE_FEATURES = {
    "discount_frequency": "discounted_lines / n_lines",
    "average_discount": "discount / n_lines",
    "weekend_ratio": "zeroifnull(try_divide(weekend_units, units))",
    "is_excise": "excise_lines > 0",
}
_CALENDAR_FEATURES = {
    "sales_frequency_per_day": "transaction_count / greatest(trading_days, 1)",
    "recency_days": "CAST(datediff(last_trading_day, last_sale) AS BIGINT)",
}
_LAST_DAY = "date_add(month_start, length(bin(days)) - 1)"

# A task's hash table of receipts takes roughly 20x the on-disk size of the input lines.
_STORED_BYTES_PER_TASK = 8 << 20
_MAX_TASKS_PER_CORE = 256


def lines_to_ledger_entries(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each line to a ledger entry. The timestamp and excise flag may be strings."""
    return lines.select(
        *by,
        "product_code",
        "product_name",
        coerce_clean_timestamp(lines, "transaction_datetime")
        .cast("date")
        .alias("sale_date"),
        *named_exprs(
            n_lines="1L",
            units="quantity",
            revenue="line_total",
            discount="coalesce(line_discount, 0)",
            discounted_lines="if(line_discount > 0, 1L, 0L)",
        ),
        coerce_boolean(lines, "is_excise").cast("bigint").alias("excise_lines"),
        *named_exprs(receipts="0L"),
    )


def receipt_counts_to_ledger_entries(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert per-product ``receipts`` counts to ledger entries with a null name and date."""
    null_keys = {"product_name": "STRING(NULL)", "sale_date": "DATE(NULL)"}
    measures = {**dict.fromkeys(LEDGER_MEASURES, "0L"), "receipts": "BIGINT(receipts)"}
    return counts.select(*by, "product_code", *named_exprs(**null_keys, **measures))


def count_receipts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct ``receipts`` per product."""
    by_product = lines.groupBy(*by, "product_code")
    return by_product.agg(*named_exprs(receipts="count(DISTINCT transaction_uid)"))


def build_ledger(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a ledger with one entry per line and one receipt count entry per product."""
    return lines_to_ledger_entries(lines, by).unionByName(
        receipt_counts_to_ledger_entries(count_receipts(lines, by), by)
    )


def consolidate_ledger(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a ledger by product, name and day, dropping rows whose measures all net to zero."""
    totals = ledger.groupBy(*by, *LEDGER_KEY).agg(*sum_columns(*LEDGER_MEASURES))
    return totals.filter(" OR ".join(f"{name} != 0" for name in LEDGER_MEASURES))


def negate_ledger(ledger: DataFrame) -> DataFrame:
    """Negate every measure, producing entries that retract ``ledger`` when added to it."""
    return with_expr_columns(ledger, **{name: f"-{name}" for name in LEDGER_MEASURES})


def by_month(ledger: DataFrame) -> DataFrame:
    """Add the monthly ledger columns ``month_start``, ``weekend_units`` and ``days``.

    ``days`` is a bitmask of the days of the month with a sale, which avoids a distinct count.
    """
    return with_expr_columns(
        ledger,
        month_start="trunc(sale_date, 'month')",
        weekend_units="if(weekday(sale_date) >= 5, units, 0)",
        days="zeroifnull(shiftleft(1L, day(sale_date) - 1))",
    )


def _aggregate_monthly_measures(monthly_ledger: DataFrame, *keys: str) -> DataFrame:
    return monthly_ledger.groupBy(*keys).agg(
        *sum_columns(*MONTH_MEASURES), *named_exprs(days="bit_or(days)")
    )


def aggregate_ledger_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger to one row per product, name and month."""
    return _aggregate_monthly_measures(by_month(ledger), *MONTH_KEY)


def build_monthly_ledger(lines: DataFrame) -> DataFrame:
    """Build the monthly ledger from two parallel scans of ``lines``."""
    sales = aggregate_ledger_by_month(lines_to_ledger_entries(lines))
    return sales.union(
        by_month(receipt_counts_to_ledger_entries(count_receipts(lines))).select(
            *sales.columns
        )
    )


def monthly_totals(monthly_ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate measures per product and month, adding the active day count and last sale date."""
    return with_expr_columns(
        _aggregate_monthly_measures(monthly_ledger, *by, "product_code", "month_start"),
        n_days="BIGINT(bit_count(days))",
        last_sale=_LAST_DAY,
        n_months="nvl2(month_start, 1, 0)",
        squared_units="CAST(units AS DECIMAL(19)) * units",
    )


def product_totals(monthly_ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each product's totals, ``last_sale`` and the features derived from totals alone."""
    totals = (
        monthly_totals(monthly_ledger, by)
        .groupBy(*by, "product_code")
        .agg(
            *sum_columns(*MONTH_MEASURES, "n_days", "n_months", "squared_units"),
            F.max("last_sale").alias("last_sale"),
        )
    )
    return with_expr_columns(totals, **_BASE_FEATURES, **_DESCRIPTIVE_FEATURES)


def _select_most_frequent_name(name_counts: DataFrame) -> DataFrame:
    """Return each product's most frequent name, with its name and line counts.

    Ties on ``n_lines`` resolve to the name that sorts first.
    """
    return name_counts.groupBy("product_code").agg(
        *named_exprs(
            dominant_name="min(struct(-n_lines, product_name)).product_name",
            n_names="count(*)",
            product_lines="sum(n_lines)",
        )
    )


def product_totals_with_names(monthly_ledger: DataFrame) -> DataFrame:
    """Return ``product_totals`` with each product's most frequent ``product_name``."""
    by_product_name = monthly_ledger.filter("n_lines != 0").groupBy(
        "product_code", "product_name"
    )
    names = _select_most_frequent_name(by_product_name.agg(*sum_columns("n_lines")))
    return product_totals(monthly_ledger).join(
        names.selectExpr("product_code", "dominant_name AS product_name"),
        "product_code",
    )


def trading_calendar(monthly_ledger: DataFrame) -> DataFrame:
    """Return a single row with the number of ``trading_days`` and the ``last_trading_day``."""
    day_bitmasks = monthly_ledger.groupBy("month_start").agg(
        *named_exprs(days="bit_or(days)")
    )
    return day_bitmasks.agg(
        *named_exprs(
            trading_days="zeroifnull(sum(bit_count(days)))",
            last_trading_day=f"max({_LAST_DAY})",
        )
    )


def with_calendar_features(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the two features that depend on the trading days of all products."""
    return with_expr_columns(with_summary(totals, calendar), **_CALENDAR_FEATURES).drop(
        *calendar.columns
    )


def features_from_months(monthly_ledger: DataFrame) -> DataFrame:
    """Build the product table from a monthly ledger, materialized to avoid recomputation."""
    monthly_ledger = runtime.materialize(monthly_ledger)
    totals = product_totals_with_names(monthly_ledger.repartition("product_code"))
    return with_calendar_features(totals, trading_calendar(monthly_ledger)).select(
        *PRODUCTS.names
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Build the product table: name, eight clustering features and six descriptive features.

    ``average_price`` is net revenue per unit. ``monthly_cv`` is the coefficient of variation
    (population standard deviation / mean) of monthly units, over months with a sale.
    """
    return features_from_months(build_monthly_ledger(lines))


def clustering_features(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the clustering inputs, per product within each ``by`` group, such as station."""
    totals = product_totals(by_month(build_ledger(lines, by)), by)
    return totals.select(*by, "product_code", *FEATURES, "is_excise")


def aggregate_products(lines: DataFrame) -> DataFrame:
    """Return each product's base totals and the line and discount counts used by its features."""
    monthly_ledger = runtime.materialize(build_monthly_ledger(lines))
    return product_totals_with_names(
        monthly_ledger.repartition("product_code")
    ).selectExpr(
        "product_code",
        "product_name",
        "total_quantity_sold",
        "total_revenue",
        "transaction_count",
        "discount AS total_discount",
        "discounted_lines",
        "n_lines AS line_count",
        "is_excise",
        "average_price",
    )


def rank_top_products_by_revenue(lines: DataFrame, count: int = 15) -> DataFrame:
    """Rank the top ``count`` products by revenue, directly from their lines.

    Selection only needs revenue. Names and distinct receipt counts are far more expensive, so they
    are computed only for the selected products.
    """
    order = [F.desc("total_revenue"), "product_code"]
    revenue = lines.groupBy("product_code").agg(
        F.sum("line_total").alias("total_revenue")
    )
    top_products = revenue.orderBy(*order).limit(count)
    top_product_lines = lines.join(
        F.broadcast(top_products), "product_code", "left_semi"
    )
    return rank_top_n(aggregate_products(top_product_lines), order, count).select(
        "rank",
        "product_code",
        "product_name",
        "total_quantity_sold",
        "total_revenue",
        "transaction_count",
    )


def compute_temporal_features(lines: DataFrame) -> DataFrame:
    """Compute the four features that distinguish steady, seasonal, weekend and dormant products."""
    monthly_ledger = by_month(lines_to_ledger_entries(lines))
    return with_calendar_features(
        product_totals(monthly_ledger), trading_calendar(monthly_ledger)
    ).select(
        "product_code", "active_days", "monthly_cv", "recency_days", "weekend_ratio"
    )


def name_variants(lines: DataFrame) -> DataFrame:
    """Return every name variant for products that appear under more than one name."""
    name_counts = lines.groupBy("product_code", "product_name").agg(
        *named_exprs(
            n_lines="count(*)",
            first_seen="min(transaction_datetime)",
            last_seen="max(transaction_datetime)",
        )
    )
    return name_counts.join(
        _select_most_frequent_name(name_counts).filter("n_names > 1"), "product_code"
    ).selectExpr(
        "product_code",
        "product_name",
        "n_lines",
        "n_lines / product_lines AS line_share",
        "first_seen",
        "last_seen",
        "product_name = dominant_name AS is_dominant",
    )


def with_trading_months(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``trading_months``, an array of the start dates of all months with a sale."""
    months = lines_to_ledger_entries(lines).agg(
        F.collect_set(F.trunc("sale_date", "month"))
    )
    return df.withColumn("trading_months", months.scalar())


def month_end_features(lines: DataFrame) -> DataFrame:
    """Compute the clustering features as of each month end, from a product's first sale onward.

    Lines are aggregated by month before taking running totals, so a window holds one row per month.
    A receipt is attributed to the month of its first line.

    Nearly every line is a distinct (product, receipt) pair, so a map-side combine would only waste
    memory. Lines are repartitioned first instead, with a partition count based on the input size.
    """
    partition_keys = ("product_code", "transaction_uid")
    cores = runtime.parallelism(lines)
    estimated_partitions = runtime.estimate_partition_count(
        lines, _STORED_BYTES_PER_TASK
    )
    repartitioned = lines.repartition(
        min(max(estimated_partitions, cores), cores * _MAX_TASKS_PER_CORE),
        *partition_keys,
    )
    receipts = repartitioned.groupBy(*partition_keys).agg(
        *named_exprs(
            month_start="trunc(min(transaction_datetime), 'month')", receipts="1L"
        )
    )
    measures = ("units", "revenue", "receipts", "n_days", "n_months", "squared_units")
    product_months = (
        monthly_totals(by_month(lines_to_ledger_entries(lines)))
        .unionByName(receipts.drop("transaction_uid"), allowMissingColumns=True)
        .groupBy("product_code", "month_start")
        .agg(*sum_columns(*measures))
    )
    window_clause = "OVER (PARTITION BY product_code ORDER BY month_start)"
    running_totals = with_expr_columns(
        product_months,
        next_sale=f"lead(month_start) {window_clause}",
        **{name: f"sum({name}) {window_clause}" for name in measures},
    )
    forward_fill_expr = """explode(filter(trading_months,
        month -> month >= month_start AND (next_sale IS NULL OR month < next_sale))) AS month"""
    return (
        with_trading_months(with_expr_columns(running_totals, **_BASE_FEATURES), lines)
        .selectExpr("*", forward_fill_expr)
        .selectExpr("product_code", "last_day(month) AS month_end", *FEATURES)
    )
