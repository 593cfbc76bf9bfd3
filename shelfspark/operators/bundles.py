"""Find bundle partners for premium products: the fast movers they co-occur with most often.

Results are exact and cover every receipt. Premium and fast-moving products are joined per receipt
only up to a fixed number of pairs; wider receipts are counted in tiles, as in ``long_receipts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import (
    with_expr_columns,
    collect_clusters_expr,
    named_exprs,
)
from shelfspark.operators.long_receipts import (
    RECEIPT_KEY,
    find_common_receipts,
    find_frequent_pairs,
)
from shelfspark.operators.lookups import join_lookup, with_summary
from shelfspark.operators.scaling import GENERAL, is_usable

# Receipts with more (premium, fast-moving) product pairs than this are treated as wide.
_WIDE_RECEIPT_PAIRS = 10_000


def assign_bundle_roles(clustered: DataFrame) -> DataFrame:
    """Return bundle-eligible general products with ``is_premium``, which is false for fast movers.

    The premium cluster has the highest mean price. Any other cluster is fast-moving if its mean
    transaction count exceeds the overall mean. These means include only usable products.
    """
    general_products = clustered.filter(F.col("segment_group") == GENERAL)
    usable_products = general_products.filter(is_usable())
    window_spec = "PARTITION BY segment_group"
    overall_mean = f"sum(sum(transaction_count)) OVER ({window_spec}) / sum(count(*)) OVER ({window_spec})"
    clusters = usable_products.groupBy("segment_group", "cluster").agg(
        *named_exprs(
            is_premium=f"row_number() OVER ({window_spec} ORDER BY avg(average_price) DESC, cluster) = 1",
            is_fast=f"sum(transaction_count) / count(*) > {overall_mean}",
        )
    )
    roles = clusters.filter("is_premium OR is_fast").agg(
        *named_exprs(
            roles=f"map_from_entries({collect_clusters_expr('struct(cluster, is_premium)')})"
        )
    )
    product_roles = with_expr_columns(
        with_summary(general_products, roles), is_premium="roles[cluster]"
    )
    return product_roles.filter("is_premium IS NOT NULL").select(
        "product_code", "is_premium"
    )


def find_bundle_candidates(
    lines: DataFrame,
    clustered: DataFrame,
    count: int = 3,
    wide_pairs: int = _WIDE_RECEIPT_PAIRS,
) -> DataFrame:
    """Return the top ``count`` fast movers for each premium product, ranked by shared receipts.

    ``confidence`` is the fraction of the premium product's receipts that contain the partner, and
    ``lift`` divides that by the partner's share of all receipts. ``wide_pairs`` affects performance
    but not the result.
    """
    roles = runtime.materialize(assign_bundle_roles(clustered))
    receipt_products = join_lookup(
        lines.select(RECEIPT_KEY, "product_code"), roles, ["product_code"], "inner"
    )
    receipt_products = runtime.materialize(receipt_products.distinct())
    wide_receipts, n_wide = runtime.materialize_with_count(
        receipt_products.groupBy(RECEIPT_KEY)
        .agg(
            *named_exprs(
                is_wide=f"count_if(is_premium) * count_if(NOT is_premium) > {wide_pairs:d}"
            )
        )
        .filter("is_wide")
    )
    if not n_wide:
        pairs = _count_shared_receipts(receipt_products)
    else:
        flagged_df = join_lookup(receipt_products, wide_receipts, [RECEIPT_KEY])
        pairs = _count_shared_receipts(flagged_df.filter("is_wide IS NULL"))
        pairs = _add_wide_receipts(pairs, flagged_df.filter("is_wide"), count)

    premium, fast_movers = _split_by_role(receipt_products)
    premium_counts = premium.groupBy("premium_code").agg(
        *named_exprs(premium_receipts="count(*)")
    )
    fast_counts = fast_movers.groupBy("fast_code").agg(
        *named_exprs(fast_receipts="count(*)")
    )
    top_partners = _select_top_partners(pairs, "premium_code", "fast_code", count)
    top_partners = top_partners.join(premium_counts, "premium_code")
    total_receipts = lines.agg(F.count_distinct(RECEIPT_KEY).alias("all_receipts"))
    return with_summary(
        join_lookup(top_partners, fast_counts, ["fast_code"]), total_receipts
    ).selectExpr(
        "premium_code",
        "rank",
        "fast_code",
        "n_receipts",
        "n_receipts / premium_receipts AS confidence",
        "(n_receipts / premium_receipts) / (fast_receipts / all_receipts) AS lift",
    )


def _split_by_role(receipt_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    premium = receipt_products.filter("is_premium").selectExpr(
        RECEIPT_KEY, "product_code AS premium_code"
    )
    fast_movers = receipt_products.filter("NOT is_premium").selectExpr(
        RECEIPT_KEY, "product_code AS fast_code"
    )
    return premium, fast_movers


def _count_shared_receipts(receipt_products: DataFrame) -> DataFrame:
    premium, fast_movers = _split_by_role(receipt_products)
    grouped_pairs = premium.join(fast_movers, RECEIPT_KEY).groupBy(
        "premium_code", "fast_code"
    )
    return grouped_pairs.agg(*named_exprs(n_receipts="count(*)"))


def _select_top_partners(
    pairs: DataFrame, partition_col: str, partner_col: str, count: int
) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_col} ORDER BY n_receipts DESC, {partner_col})"
    return with_expr_columns(pairs, rank=rank).filter(f"rank <= {count:d}")


def _add_wide_receipts(pairs: DataFrame, wide_rows: DataFrame, count: int) -> DataFrame:
    """Add wide-receipt counts to ``pairs``, along with any new pairs that could rank in the top N.

    ``pairs`` holds the counts from regular receipts. Premium products that appear on the same set
    of wide receipts are grouped, so partners are counted once per group. A partner that co-occurs
    only on wide receipts can reach a product's top ``count`` only if it is in the group's top
    ``count``, since those partners would otherwise all outrank it.
    """
    premium, fast_movers = _split_by_role(runtime.materialize(wide_rows))
    hash_exprs = (
        f"sum(CAST(xxhash64({salt}, {RECEIPT_KEY}) AS DECIMAL(20)))" for salt in (0, 1)
    )
    premium_groups = runtime.materialize(
        premium.groupBy("premium_code").agg(
            *named_exprs(owner=f"concat_ws(' ', {', '.join(hash_exprs)})")
        )
    )
    group_receipts = premium.join(premium_groups, "premium_code").select(
        "owner", RECEIPT_KEY
    )
    group_receipts = runtime.materialize(group_receipts.distinct())
    partners = fast_movers.withColumnRenamed("fast_code", "partner")

    pairs = runtime.materialize(pairs.withColumnRenamed("fast_code", "partner"))
    updated_pairs = (
        find_common_receipts(
            join_lookup(pairs, premium_groups, ["premium_code"], "inner"),
            group_receipts,
            partners,
        )
        .groupBy("premium_code", "partner")
        .agg(*named_exprs(n_receipts="max(n_receipts) + count(*)"))
    )
    top_partners = _select_top_partners(
        find_frequent_pairs(group_receipts, partners, best=count),
        "owner",
        "partner",
        count,
    )
    top_partners = top_partners.groupBy("owner").agg(
        *named_exprs(best="collect_list(struct(partner, n_receipts))")
    )
    candidates = join_lookup(
        premium_groups, runtime.materialize(top_partners), ["owner"]
    )
    return (
        pairs.union(updated_pairs)
        .union(candidates.selectExpr("premium_code", "inline(best)"))
        .groupBy("premium_code", F.col("partner").alias("fast_code"))
        .agg(*named_exprs(n_receipts="max(n_receipts)"))
    )
