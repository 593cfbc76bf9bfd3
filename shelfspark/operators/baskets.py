"""Frequent itemset mining: products often bought together, for bundles and shelf placement.

Results are exact and cover every receipt. Very long receipts, such as those from a stocktake or a
till that stopped incrementing receipt numbers, are counted without enumerating their product
combinations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import named_exprs, sum_columns
from shelfspark.functions.vectors import array_expr
from shelfspark.operators.long_receipts import (
    RECEIPT_KEY,
    find_common_receipts,
    find_frequent_pairs,
)
from shelfspark.operators.lookups import join_lookup

# Receipts with more distinct products than this are treated as long.
_LONG_RECEIPT_PRODUCTS = 256


def find_frequent_itemsets(
    lines: DataFrame,
    min_receipts: int = 10,
    max_size: int = 4,
    long_receipt_threshold: int = _LONG_RECEIPT_PRODUCTS,
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` products in at least ``min_receipts`` baskets.

    MLlib's FP-growth has no itemset size limit and would enumerate every subset of a recurring
    long basket. Instead, itemsets are grown one product at a time. For each frequent prefix, a
    basket keeps only the subsequent products that extend it to another frequent itemset. Products
    are sorted by ascending frequency, so best sellers come last and have the fewest extensions.

    Long receipts are excluded from the baskets and counted separately in tiles, so
    ``long_receipt_threshold`` affects performance but not the result.
    """
    if min_receipts < 1 or max_size < 2:
        raise ValueError(
            "Expected min_receipts of at least 1 and max_size of at least 2."
        )
    receipt_products = runtime.materialize(
        lines.select(RECEIPT_KEY, "product_code").distinct()
    )
    indexed_products = (
        receipt_products.groupBy("product_code")
        .agg(*named_exprs(own_receipts="count(*)"))
        .filter(f"own_receipts >= {min_receipts:d}")
        .orderBy("own_receipts", "product_code")
        .withColumn("item", F.monotonically_increasing_id())
    )
    receipt_lengths = receipt_products.groupBy(RECEIPT_KEY).agg(
        *named_exprs(length="count(*)")
    )
    items, (long_receipts, n_long), n_receipts = runtime.run_concurrently(
        lines.sparkSession,
        lambda: runtime.materialize(indexed_products),
        lambda: runtime.materialize_with_count(
            receipt_lengths.filter(f"length > {long_receipt_threshold:d}")
        ),
        receipt_lengths.count,
    )

    receipt_items = join_lookup(
        receipt_products, items, ["product_code"], "inner"
    ).select(RECEIPT_KEY, "item")
    long_receipt_itemsets = None
    if n_long:
        items_with_length = join_lookup(receipt_items, long_receipts, [RECEIPT_KEY])
        long_receipt_items = items_with_length.filter("length IS NOT NULL").selectExpr(
            RECEIPT_KEY, "item AS partner"
        )
        long_receipt_itemsets = _LongReceiptItemsets(
            runtime.materialize(long_receipt_items), min_receipts
        )
        receipt_items = items_with_length.filter("length IS NULL")
    baskets = receipt_items.groupBy(RECEIPT_KEY).agg(
        *named_exprs(later="sort_array(collect_list(item))")
    )
    itemsets = _grow_itemsets(
        baskets.select("later"), long_receipt_itemsets, min_receipts, max_size
    )

    itemset_products = join_lookup(
        itemsets.selectExpr("*", "explode(items) AS item"), items, ["item"], "inner"
    )
    return (
        itemset_products.groupBy("items", "n_receipts")
        .agg(
            *named_exprs(
                products="array_join(sort_array(collect_list(product_code)), '+')"
            ),
            F.product(F.col("own_receipts") / n_receipts).alias("by_chance"),
        )
        .selectExpr(
            "products",
            "size(items) AS set_size",
            "n_receipts",
            f"n_receipts / {n_receipts} AS support",
            f"n_receipts / {n_receipts} / by_chance AS lift",
        )
    )


class _LongReceiptItemsets:
    """Tracks the items on long receipts and their frequent itemsets of the current size."""

    def __init__(self, items: DataFrame, min_receipts: int) -> None:
        self._items = items
        self._min_receipts = min_receipts
        self._sets = items.selectExpr(RECEIPT_KEY, "array(partner) AS owner")

    def frequent_with(
        self, candidate_counts: DataFrame, item_cols: list[str]
    ) -> DataFrame:
        """Advance one level and return its frequent itemsets, given counts from regular receipts.

        Each itemset is split into its prefix (``owner``) and last item (``partner``). An itemset
        that appears on no regular receipt must be frequent on long receipts alone, so tiled
        counting finds it.
        """
        *prefix_cols, last_col = item_cols
        pair_keys = ["owner", "partner"]
        is_frequent = f"n_receipts >= {self._min_receipts:d}"
        prefix_counts = self._sets.groupBy("owner").agg(
            *named_exprs(headroom="count(*)")
        )
        regular_counts = candidate_counts.selectExpr(
            array_expr(prefix_cols), last_col, "n_receipts"
        )
        candidates = (
            join_lookup(
                regular_counts.toDF(*pair_keys, "n_receipts"),
                runtime.materialize(prefix_counts),
                ["owner"],
            )
            .filter(f"zeroifnull(headroom) + {is_frequent}")
            .drop("headroom")
        )
        prefixes, n_prefix_rows = self._recurring(self._sets, "owner")
        if n_prefix_rows:
            extensions, _ = self._recurring(self._items, "partner")
            frequent_pairs = find_frequent_pairs(
                prefixes, extensions, self._min_receipts
            )
            tiled_candidates = frequent_pairs.filter(
                "partner > array_max(owner)"
            ).withColumn("n_receipts", F.lit(0))
            candidates = (
                candidates.union(tiled_candidates)
                .groupBy(*pair_keys)
                .agg(*sum_columns("n_receipts"))
            )
        candidates = runtime.materialize(candidates)

        occurrences = runtime.materialize(
            find_common_receipts(candidates.select(*pair_keys), self._sets, self._items)
        )
        grouped_counts = candidates.union(
            occurrences.selectExpr(*pair_keys, "1L")
        ).groupBy(*pair_keys)
        frequent = runtime.materialize(
            grouped_counts.agg(*sum_columns("n_receipts")).filter(is_frequent)
        )
        self._sets = occurrences.join(frequent, pair_keys, "left_semi").selectExpr(
            RECEIPT_KEY, "array_append(owner, partner) AS owner"
        )
        prefix_exprs = (
            f"owner[{index}] AS {name}" for index, name in enumerate(prefix_cols)
        )
        return frequent.selectExpr(
            *prefix_exprs, f"partner AS {last_col}", "n_receipts"
        )

    def _recurring(self, df: DataFrame, key_col: str) -> tuple[DataFrame, int]:
        frequent_keys = (
            df.groupBy(key_col).count().filter(f"count >= {self._min_receipts:d}")
        )
        return runtime.materialize_with_count(
            df.join(frequent_keys, key_col, "left_semi")
        )


def _grow_itemsets(
    baskets: DataFrame,
    long_receipt_itemsets: _LongReceiptItemsets | None,
    min_receipts: int,
    max_size: int,
) -> DataFrame:
    """Return frequent itemsets (``items``, ``n_receipts``) from baskets of ascending item IDs."""
    levels = []
    for size in range(2, max_size + 1):
        *prefix_cols, last_col = item_cols = [f"item_{index}" for index in range(size)]
        baskets = (
            runtime.materialize(baskets.filter("size(later) > 1"))
            .selectExpr(
                "*",
                f"posexplode(slice(later, 1, size(later) - 1)) AS (at, {prefix_cols[-1]})",
            )
            .selectExpr(*prefix_cols, "slice(later, at + 2, size(later)) AS later")
        )
        candidates = baskets.selectExpr(*prefix_cols, f"explode(later) AS {last_col}")
        candidate_counts = candidates.groupBy(*item_cols).agg(
            *named_exprs(n_receipts="count(*)")
        )
        if long_receipt_itemsets:
            frequent = long_receipt_itemsets.frequent_with(candidate_counts, item_cols)
        else:
            frequent = runtime.materialize(
                candidate_counts.filter(f"n_receipts >= {min_receipts:d}")
            )
        levels.append(
            frequent.selectExpr(f"{array_expr(item_cols)} AS items", "n_receipts")
        )
        if size == max_size or frequent.isEmpty():
            break

        extensions = frequent.groupBy(*prefix_cols).agg(
            *named_exprs(viable=f"collect_list({last_col})")
        )
        baskets = join_lookup(
            baskets, extensions.filter("size(viable) > 1"), prefix_cols, "inner"
        )
        baskets = baskets.selectExpr(
            *prefix_cols, "array_intersect(later, viable) AS later"
        )
    return reduce(DataFrame.union, levels)
