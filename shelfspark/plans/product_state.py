"""Maintain stored product features incrementally, at a cost proportional to the change.

- ``monthly_sales`` has a row per product, name and month. It is sorted by a hash bucket of the
  product, so an update reads only the Parquet pages of the affected buckets.
- ``calendar`` has a row per trading day.
- ``product_features`` holds the features derived from a product's own sales. The two that depend on
  the calendar are computed on read, so a new trading day does not rewrite unaffected products.
- ``daily_lines`` is maintained only where lines can be retracted, to detect when a product has no
  lines left on a day. Only the affected buckets and dates are read.
"""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, Observation

from shelfspark import runtime, schemas
from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.operators import features
from shelfspark.sources.live_tables import LiveFolder, LiveTable

CALENDAR = LiveTable("calendar", schemas.DAILY_LINE_COUNTS)
MONTHLY_SALES = LiveTable(
    "monthly_sales",
    schemas.MONTHLY_SALES,
    ("bucket", *features.MONTH_KEY),
    is_sorted=True,
)
DAILY_LINES = LiveTable(
    "daily_lines",
    schemas.DAILY_PRODUCT_LINE_COUNTS,
    tuple(schemas.DAILY_PRODUCT_LINE_COUNTS.names[:-1]),
    is_sorted=True,
)
PRODUCTS = LiveTable("product_features", schemas.STORED_PRODUCTS, ("product_code",))

_N_BUCKETS = 65_536
# Above this many buckets, the filter prunes too few pages to be worth evaluating.
_MAX_LISTED_BUCKETS = 500
# IN lists up to this size are pushed down to Parquet exactly; longer ones only as a min/max range.
_MAX_IN_FILTER_VALUES = 10

_ALL_MEASURES_ZERO = " AND ".join(f"{name} = 0" for name in features.MONTH_MEASURES)


def with_bucket(df: DataFrame, key_expr: str) -> DataFrame:
    """Add a ``bucket`` column by hashing the SQL expression ``key_expr``."""
    return with_expr_columns(df, bucket=f"pmod(hash({key_expr}), {_N_BUCKETS})")


def materialize_bucketed(
    changes: DataFrame, key_expr: str, date_expr: str = "DATE(NULL)"
) -> tuple[DataFrame, str]:
    """Return ``changes`` bucketed and materialized, with a predicate for its buckets and dates."""
    observation = Observation()
    metrics = named_exprs(
        buckets="collect_set(bucket)",
        first=f"min({date_expr})",
        last=f"max({date_expr})",
    )
    changes = runtime.materialize(
        with_bucket(changes, key_expr).observe(observation, *metrics)
    )
    buckets, min_date, max_date = map(observation.get.get, ("buckets", "first", "last"))

    conditions = [
        (
            f"{date_expr} BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
            if min_date
            else "true"
        )
    ]
    if len(buckets or ()) <= _MAX_LISTED_BUCKETS:
        batches = batched(map(str, sorted(buckets or ())), _MAX_IN_FILTER_VALUES)
        conditions.append(
            " OR ".join(f"bucket IN ({', '.join(batch)})" for batch in batches)
            or "false"
        )
    return changes, " AND ".join(f"({condition})" for condition in conditions)


def mark_ended_days(folder: LiveFolder, entries: DataFrame) -> DataFrame:
    """Aggregate ledger ``entries``, which may be negative, and update the daily line counts.
    Flag as ``has_ended`` those that leave their product and name with no lines on that day.
    """
    changes, predicate = materialize_bucketed(
        features.consolidate_ledger(entries), "product_code", "sale_date"
    )
    line_counts = changes.filter("sale_date IS NOT NULL").select(
        *DAILY_LINES.schema.names
    )
    if not folder.has(DAILY_LINES):
        folder.replace(DAILY_LINES, line_counts)
        return changes
    folder.add(DAILY_LINES, line_counts, predicate)
    remaining = folder.read(DAILY_LINES, predicate).withColumnRenamed(
        "n_lines", "remaining"
    )
    joined = changes.join(remaining, list(DAILY_LINES.key), "left")
    return with_expr_columns(joined, has_ended="remaining IS NULL")


def apply_ledger_entries(
    folder: LiveFolder,
    entries: DataFrame,
    on_update: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Apply ledger ``entries`` to the stored sales and calendar. ``entries`` is read twice.

    ``on_update`` receives the updated monthly ledger of the affected products, and the codes of
    products that had a monthly row deleted. It runs concurrently with the sales write.
    """

    def update_monthly_sales() -> None:
        monthly_sales = _merge_monthly_sales(folder, entries)
        active = monthly_sales.filter(f"NOT ({_ALL_MEASURES_ZERO})")
        deleted = monthly_sales.filter(_ALL_MEASURES_ZERO)
        runtime.run_concurrently(
            folder.spark,
            lambda: folder.upsert(MONTHLY_SALES, active.filter("is_changed"), deleted),
            lambda: on_update(
                active.repartition("product_code"), deleted.select("product_code")
            ),
        )

    def update_calendar() -> None:
        changes = entries.filter("n_lines != 0").select(*CALENDAR.schema.names)
        daily_counts = (
            folder.read(CALENDAR)
            .union(changes)
            .groupBy("sale_date")
            .agg(*sum_columns("n_lines"))
        )
        folder.replace(CALENDAR, daily_counts.filter("n_lines != 0"))

    runtime.run_concurrently(folder.spark, update_monthly_sales, update_calendar)


def _merge_monthly_sales(folder: LiveFolder, entries: DataFrame) -> DataFrame:
    """Return all months of the affected products after adding ``entries``, with ``is_changed``."""
    ended_days_expr = (
        "if(has_ended, days, 0L)" if "has_ended" in entries.columns else "0L"
    )
    measures = sum_columns(*features.MONTH_MEASURES)
    changes, predicate = materialize_bucketed(
        features.by_month(entries)
        .groupBy(*features.MONTH_KEY)
        .agg(
            *measures,
            *named_exprs(
                days="bit_or(days)",
                ended=f"bit_or({ended_days_expr})",
                is_changed="true",
            ),
        ),
        "product_code",
    )
    if not folder.has(MONTHLY_SALES):
        return changes
    existing = folder.read(MONTHLY_SALES, predicate).join(
        changes, "product_code", "left_semi"
    )
    flags = named_exprs(
        days="bit_or(days) & ~zeroifnull(bit_or(ended))",
        is_changed="count(is_changed) > 0",
    )
    grouped = changes.unionByName(existing, allowMissingColumns=True).groupBy(
        *MONTHLY_SALES.key
    )
    return runtime.materialize(grouped.agg(*measures, *flags))


def update_products(folder: LiveFolder, entries: DataFrame) -> None:
    """Apply ledger ``entries`` and recompute the features of the affected products."""

    def upsert_products(monthly_sales: DataFrame, delete_keys: DataFrame) -> None:
        folder.upsert(
            PRODUCTS, features.product_totals_with_names(monthly_sales), delete_keys
        )

    apply_ledger_entries(folder, entries, upsert_products)


def read_stored_products(folder: LiveFolder) -> DataFrame:
    """Read the product table maintained by ``update_products`` and add the calendar features."""
    calendar = folder.read(CALENDAR).agg(
        *named_exprs(trading_days="count(*)", last_trading_day="max(sale_date)")
    )
    products = features.with_calendar_features(folder.read(PRODUCTS), calendar)
    return products.select(*schemas.PRODUCTS.names)
