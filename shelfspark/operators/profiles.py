"""Describe clusters in business terms: size, behaviour, segment name and category mix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.functions.text import trim
from shelfspark.operators.scaling import EXCISE, is_usable, with_segment_group

# Maps each profile column to the product feature it averages.
_AVERAGE_METRICS = {
    "avg_quantity_sold": "total_quantity_sold",
    "avg_revenue": "total_revenue",
    "avg_price": "average_price",
    "avg_transaction_count": "transaction_count",
    "avg_qty_per_txn": "average_quantity_per_transaction",
    "avg_revenue_per_txn": "revenue_per_transaction",
}
_BEHAVIOUR_METRICS = {
    "avg_discount_frequency": "discount_frequency",
    "avg_discount": "average_discount",
    "avg_sales_frequency": "sales_frequency_per_day",
    "avg_recency_days": "recency_days",
    "avg_weekend_ratio": "weekend_ratio",
}

STAPLES = "fast-moving staples"
PREMIUM = "premium"
LONG_TAIL = "slow-moving long tail"

# A premium cluster's typical price is at least this multiple of its group's.
_PREMIUM_PRICE_INDEX = 1.5

_ADVICE = {
    "stock_advice": {
        STAPLES: "Hold generous safety stock and reorder early; a gap costs sales every day.",
        PREMIUM: "Order small lots often, since each unit ties up much capital.",
        LONG_TAIL: "Carry the minimum, and review for delisting every cycle.",
    },
    "shelf_advice": {
        STAPLES: "Give wide facings at eye level, along the main route through the store.",
        PREMIUM: "Present in a destination area of its own.",
        LONG_TAIL: "Cut to single facings and gather on a few shelves.",
    },
    "promotion_advice": {
        STAPLES: "Use multi-buy offers to bring shoppers in.",
        PREMIUM: "Guard the margin: make targeted offers and bundle with fast movers.",
        LONG_TAIL: "Mark down to clear what is left.",
    },
}
_EXCISE_CAUTION = (
    "Excise goods: check the legal limits on prices and advertising first. "
)


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Count the products in each cluster."""
    return clustered.groupBy("cluster").agg(*named_exprs(n_products="count(*)"))


def build_cluster_profiles(
    clustered: DataFrame, keys: Sequence[str] = (), with_habits: bool = False
) -> DataFrame:
    """Return each cluster's size, unweighted feature means, and revenue total, share and rank.

    Shares and ranks are computed across both segment groups, partitioned by ``keys``. Input
    without ``segment_group`` is treated as a single group. ``with_habits`` adds the means of the
    discount and timing features.
    """

    def mean_exprs(metrics: Mapping[str, str]) -> dict[str, str]:
        return {
            name: f"avg(nanvl(DOUBLE({feature}), NULL))"
            for name, feature in metrics.items()
        }

    if "segment_group" not in clustered.columns:
        clustered = with_segment_group(clustered, separate_excise=False)
    behaviour_metrics = _BEHAVIOUR_METRICS if with_habits else {}
    # The windows run after aggregation, so they process only one row per cluster.
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return clustered.groupBy(*keys, "cluster").agg(
        *named_exprs(
            n_products="count(*)",
            **mean_exprs(_AVERAGE_METRICS),
            total_revenue="sum(total_revenue)",
            revenue_share=f"try_divide(sum(total_revenue), sum(sum(total_revenue)) OVER ({partition_by}))",
            **mean_exprs(behaviour_metrics),
            segment_group="min(segment_group)",
            revenue_rank=f"row_number() OVER ({partition_by} ORDER BY sum(total_revenue) DESC, cluster)",
        )
    )


def map_segment_name(mapping: Mapping[str, object]) -> Column:
    """Look up each row's ``segment_name`` in ``mapping``."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return lookup[F.col("segment_name")]


def name_segments(clustered: DataFrame) -> DataFrame:
    """Assign each cluster a segment name and stock, shelf and promotion advice.

    Each index compares a cluster's geometric mean with that of its segment group. Geometric means
    stop a single best seller from making all other clusters look slow-moving. A cluster is premium
    if its price index reaches the premium threshold and its revenue index is at least 1. Of the
    rest, those with a frequency index of at least 1 are staples, and the others are long tail.
    """
    index_features = {
        "frequency_index": "transaction_count",
        "price_index": "average_price",
        "revenue_index": "total_revenue",
    }
    log_sum_exprs = {
        name: f"sum(log1p({feature})) FILTER (WHERE usable)"
        for name, feature in index_features.items()
    }
    cluster_totals = (
        clustered.withColumn("usable", is_usable())
        .groupBy("segment_group", "cluster")
        .agg(
            *named_exprs(n_products="count(*)", n_usable="count_if(usable)"),
            *sum_columns("total_revenue"),
            *named_exprs(**log_sum_exprs),
        )
    )
    group_window = "OVER (PARTITION BY segment_group)"
    index_exprs = {
        name: f"""round(exp(try_divide({name}, n_usable)
                            - try_divide(sum({name}) {group_window}, sum(n_usable) {group_window})), 6)"""
        for name in index_features
    }
    labelled = with_expr_columns(
        with_expr_columns(cluster_totals, **index_exprs).drop("n_usable"),
        segment_name=f"""CASE
            WHEN price_index >= {_PREMIUM_PRICE_INDEX} AND revenue_index >= 1 THEN '{PREMIUM}'
            WHEN frequency_index >= 1 THEN '{STAPLES}'
            ELSE '{LONG_TAIL}' END""",
    )
    advice = {topic: map_segment_name(texts) for topic, texts in _ADVICE.items()}
    caution = F.when(F.col("segment_group") == EXCISE, _EXCISE_CAUTION).otherwise("")
    advice["promotion_advice"] = F.concat(caution, advice["promotion_advice"])
    return labelled.withColumns(advice)


def get_latest_categories(reports: DataFrame) -> DataFrame:
    """Return each product's division and category from the latest monthly report that has both."""
    normalised_cols = {name: F.upper(trim(name)) for name in ("division", "category")}
    return (
        reports.withColumns(normalised_cols)
        .filter("product_code IS NOT NULL AND division != '' AND category != ''")
        .groupBy("product_code")
        .agg(
            *named_exprs(
                latest="min(struct(-unix_date(report_month), division, category))"
            )
        )
        .select("product_code", "latest.division", "latest.category")
    )


def compute_category_mix(clustered: DataFrame, reports: DataFrame) -> DataFrame:
    """Return product counts and revenue by cluster, division and category (null if unmatched)."""
    category_totals = (
        clustered.join(get_latest_categories(reports), "product_code", "left")
        .groupBy("cluster", "division", "category")
        .agg(*named_exprs(n_products="count(*)"), *sum_columns("total_revenue"))
    )
    cluster_revenue = "sum(total_revenue) OVER (PARTITION BY cluster)"
    return with_expr_columns(
        category_totals,
        share_of_cluster=f"try_divide(total_revenue, {cluster_revenue})",
    )
