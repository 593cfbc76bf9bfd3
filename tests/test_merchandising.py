"""Test demand metrics against hand-computed values and basket jobs against brute-force counts."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark import runtime, schemas
from shelfspark.operators import (
    baskets,
    bundles,
    demand,
    long_receipts,
    prices,
    profiles,
)
from tests.support import brute_force
from tests.support.builders import clustered, line, lines, make_product
from tests.support.compare import assert_rows_equal, collect_tuples


def make_dated_line(month_day: str, code: str, units: int, **overrides) -> dict:
    return line(
        code, f"receipt {month_day}", f"2025-{month_day} 12:00:00", units, **overrides
    )


def baskets_to_lines(transactions: list[set[str]]):
    return lines(
        *(
            line(code, f"r{n}")
            for n, codes in enumerate(transactions)
            for code in [*codes, min(codes)]
        )
    )


def test_daily_demand_counts_trading_days_without_sales(spark):
    sales_df = lines(
        *(
            make_dated_line("01-01", "A", 3),
            make_dated_line("01-01", "A", 4),
            make_dated_line("03-01", "A", 2),
        ),
        *(make_dated_line("01-02", "B", 0), make_dated_line("01-09", "B", 0)),
    )
    daily_units = [7, 0, 0, 2]
    assert_rows_equal(
        demand.daily_demand(sales_df, clustered(make_product("A", cluster=5))),
        [
            ("A", 5, 2.25, np.std(daily_units), np.quantile(daily_units, 0.95), 7, 2),
            ("B", None, 0.0, 0.0, 0.0, 0, 4),
        ],
    )


def test_staples_get_more_safety_stock_than_new_products(spark):
    clustered_df = clustered(
        make_product("A", 1, 0, transaction_count=900), make_product("B", 1, 1)
    )
    sales_df = lines(
        *(
            make_dated_line(day, code, units)
            for code in "AN"
            for day, units in [("01-01", 2), ("01-02", 4)]
        )
    )
    # The latest valid quotes in effect are the two from 1 January 2025; the longer lead time applies.
    lead_times = [(2024, 1, 30), (2025, 1, 4), (2025, 1, 3)]
    lead_times += [(2025, 2, 0), (2025, 2, None), (2025, 3, 9)]
    rows = [("A", date(year, 1, day), lead_days) for year, day, lead_days in lead_times]
    lead_times_df = runtime.create_small_dataframe(spark, rows, schemas.LEAD_TIMES)
    assert_rows_equal(
        demand.reorder_points(
            sales_df, clustered_df, lead_times_df, default_lead_days=9
        ),
        [
            ("A", 0, "fast-moving staples", 4, 12.0, 2 * 2.326348, 17),
            ("N", None, "slow-moving long tail", 9, 27.0, 3 * 0.841621, 30),
        ],
        tolerance=1e-6,
    )


def test_promotion_day_requires_more_than_half_of_lines_discounted(spark):
    sales_df = lines(
        make_dated_line("01-01", "A", 6, line_discount=1),
        *(
            make_dated_line("01-02", "A", 1, line_discount=1),
            make_dated_line("01-02", "A", 1, line_discount=None),
        ),
        *(
            make_dated_line("01-01", "B", 2, line_discount=1),
            make_dated_line("01-02", "B", 0),
        ),
        make_dated_line("01-01", "C", 1),
    )
    assert_rows_equal(
        demand.promotion_response(sales_df, clustered(make_product("A"))),
        [("A", 0, 1, 1, 6.0, 2.0, 3.0), ("B", None, 1, 1, 2.0, 0.0, None)],
    )


def test_seasonality_zero_fills_trading_months_without_sales(spark):
    sales_df = lines(
        make_dated_line("01-04", "A", 3),
        make_dated_line("01-06", "A", 1),
        make_dated_line("05-01", "B", 0),
    )
    january, may = date(2025, 1, 1), date(2025, 5, 1)
    assert_rows_equal(
        demand.seasonality(sales_df),
        [
            ("A", january, 4, 4000, 3, 2, 2.0),
            ("A", may, 0, 0, 0, 0, 0.0),
            ("B", january, 0, 0, 0, 0, None),
            ("B", may, 0, 0, 0, 1, None),
        ],
    )


def test_monthly_revenue_includes_unclustered_products(spark):
    sales_df = lines(
        make_dated_line("01-01", "A", 1),
        make_dated_line("01-01", "B", 2),
        make_dated_line("01-01", "N", 1),
        make_dated_line("02-01", "A", 0),
    )
    assert_rows_equal(
        demand.monthly_revenue(
            sales_df, clustered(make_product("A"), make_product("B"))
        ),
        [
            (date(2025, 1, 1), 0, 3, 3000, 1, 2, 0.75),
            (date(2025, 1, 1), None, 1, 1000, 1, 1, 0.25),
            (date(2025, 2, 1), 0, 0, 0, 1, 1, None),
        ],
    )


def test_delisting_shortlist_starts_at_ninety_days_without_sales(spark):
    clustered_df = clustered(
        *(make_product(code, 1, 2) for code in "ABC"),
        make_product("D", 1, 3),
        make_product("E", 9, 0),
    )
    sales_df = lines(
        make_dated_line("01-01", "A", 2),
        make_dated_line("01-02", "B", 0),
        make_dated_line("04-01", "N", 1),
    )
    assert_rows_equal(
        demand.delisting_shortlist(sales_df, clustered_df).drop(
            "product_name", "segment_group"
        ),
        [("A", 2, 2, 2000, date(2025, 1, 1), 90), ("C", 2, 0, 0, None, None)],
    )


def test_reverted_price_starts_new_period_and_ties_use_highest_price(spark):
    dated_prices = [
        ("01-01", 10),
        ("01-01", 5),
        ("01-03", 10),
        ("01-05", 0),
        ("02-01", 10),
    ]
    sales_rows = (
        make_dated_line(day, "A", 2, unit_price=price) for day, price in dated_prices
    )
    sales_df = lines(*sales_rows, make_dated_line("03-01", "N", 0))
    assert_rows_equal(
        prices.build_price_history(sales_df, clustered(make_product("A", cluster=4))),
        [
            ("A", date(2025, 1, 1), date(2025, 1, 4), 4, 10, None, 6, 50, 3.0),
            ("A", date(2025, 1, 5), date(2025, 1, 31), 4, 0, 0.0, 2, 0, 2.0),
            ("A", date(2025, 2, 1), date(2025, 3, 1), 4, 10, None, 2, 20, 1.0),
            ("N", date(2025, 3, 1), date(2025, 3, 1), None, 1000, None, 0, 0, 0.0),
        ],
    )


def test_cluster_profiles_handle_missing_segment_group_and_many_clusters(spark):
    clustered_df = spark.range(12_000).selectExpr(
        "INT(id) AS cluster", *(f"id AS {name}" for name in schemas.FEATURES)
    )
    result_df = profiles.build_cluster_profiles(clustered_df).select(
        "cluster", "segment_group", "revenue_rank"
    )
    assert_rows_equal(
        result_df, [(cluster, "all", 12_000 - cluster) for cluster in range(12_000)]
    )


def generate_baskets(codes: list[str], seed: int) -> list[set[str]]:
    rng = np.random.default_rng(seed)
    sizes = [*rng.integers(1, 5, 150), *rng.integers(len(codes) // 2, len(codes), 6)]
    return [set(rng.choice(codes, size, replace=False).tolist()) for size in sizes]


@pytest.mark.parametrize(
    "min_receipts, max_size, long_products",
    [(1, 2, 4), (6, 5, 256), (6, 4, 4), (12, 4, 0)],
)
def test_frequent_itemsets_match_brute_force(
    spark, min_receipts, max_size, long_products
):
    transactions = generate_baskets(list("ABCDEFGHIJK"), seed=min_receipts)
    expected = brute_force.frequent_sets(transactions, min_receipts, max_size)
    assert expected
    assert_rows_equal(
        baskets.find_frequent_itemsets(
            baskets_to_lines(transactions), min_receipts, max_size, long_products
        ),
        expected,
    )


@pytest.mark.parametrize("wide_pairs", [0, 8, 10_000])
def test_bundles_are_independent_of_wide_pairs_threshold(spark, wide_pairs):
    premium_codes = [f"P{n}" for n in range(25)]
    fast_codes = [f"F{n}" for n in range(15)]
    clustered_df = clustered(
        *(make_product(code, 1, 0, average_price=900) for code in premium_codes),
        *(make_product(code, 50, 1) for code in fast_codes),
        make_product("slow", 1, 2),
        make_product("excise", 9999, 3, is_excise=True),
    )
    transactions = generate_baskets(
        [*premium_codes, *fast_codes, "slow", "excise", "new"], seed=1
    )
    receipt_counts = Counter(code for basket in transactions for code in basket)
    expected = []
    for code in premium_codes:
        pair_counts = Counter(
            fast_code
            for basket in transactions
            if code in basket
            for fast_code in basket & set(fast_codes)
        )
        for rank, (fast_code, count) in enumerate(
            sorted(pair_counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3], 1
        ):
            confidence = count / receipt_counts[code]
            expected.append(
                (
                    code,
                    rank,
                    fast_code,
                    count,
                    confidence,
                    confidence * len(transactions) / receipt_counts[fast_code],
                )
            )
    assert_rows_equal(
        bundles.find_bundle_candidates(
            baskets_to_lines(transactions), clustered_df, wide_pairs=wide_pairs
        ),
        expected,
    )


@pytest.fixture(scope="module")
def long_baskets():
    """Return a binary receipt-product matrix of 20 distinct receipts with ~2,000 products each."""
    return (np.random.default_rng(2).random((20, 6_000)) < 1 / 3).astype(np.float32)


def make_receipt_products_df(spark, basket_matrix):
    rows = [
        (f"r{receipt}", f"{code:04d}") for receipt, code in np.argwhere(basket_matrix)
    ]
    return runtime.create_small_dataframe(
        spark, rows, "transaction_uid STRING, product_code STRING"
    )


def test_distinct_long_receipts_produce_exact_pairs_and_bundles(spark, long_baskets):
    sales_df = make_receipt_products_df(spark, long_baskets)
    pair_counts = long_baskets.T @ long_baskets
    frequent_pairs = np.argwhere(np.triu(pair_counts >= 10, 1))
    expected = [(f"{a:04d}+{b:04d}", int(pair_counts[a, b])) for a, b in frequent_pairs]
    result_df = baskets.find_frequent_itemsets(sales_df, max_size=2).select(
        "products", "n_receipts"
    )
    assert_rows_equal(result_df, expected)

    cluster_features_df = clustered(
        make_product("", 1, 0, average_price=900), make_product("", 50, 1)
    ).drop("product_code")
    codes_df = spark.range(6_000).selectExpr(
        "format_string('%04d', id) AS product_code", "INT(id % 2) AS cluster"
    )
    result_df = bundles.find_bundle_candidates(
        sales_df, codes_df.join(cluster_features_df, "cluster")
    )
    top_indices = np.argsort(-pair_counts[::2, 1::2], axis=1, kind="stable")[:, :3]
    expected = [
        (f"{2 * a:04d}", n + 1, f"{2 * b + 1:04d}")
        for (a, n), b in np.ndenumerate(top_indices)
    ]
    expected_with_sales = [
        row for row in expected if long_baskets[:, int(row[0])].any()
    ]
    assert_rows_equal(
        result_df.select("premium_code", "rank", "fast_code"), expected_with_sales
    )


def test_tiling_long_receipts_avoids_partition_skew(spark, long_baskets):
    sales_df = make_receipt_products_df(spark, long_baskets)
    side_dfs = (sales_df.toDF("transaction_uid", side) for side in ("owner", "partner"))
    tiles_df, _, _ = long_receipts.partition_into_tiles(*side_dfs)
    partition_counts_df = tiles_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("owners") * F.size("partners"))
    )
    pairs_per_partition = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(pairs_per_partition)
        == (long_baskets.sum(axis=1).astype(int) ** 2).sum()
        > 3 * max(pairs_per_partition)
    )
    assert tiles_df.count() < 1_000


def test_receipt_with_all_products_is_counted_without_materialising_pairs(spark):
    # Materialising this receipt's product pairs would produce billions of rows.
    codes_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) AS product_code", "id"
    )
    stocktake_df = codes_df.select(
        "product_code", F.lit("stocktake").alias("transaction_uid")
    )
    sales_df = stocktake_df.union(
        baskets_to_lines([{"000002", "000009"}] * 9).select(*stocktake_df.columns)
    )
    assert collect_tuples(
        baskets.find_frequent_itemsets(sales_df), "products", "n_receipts"
    ) == [("000002+000009", 10)]

    cluster_features_df = clustered(
        make_product("", 1, 0, average_price=900), make_product("", 50, 1)
    ).drop("product_code")
    clustered_df = codes_df.withColumn("cluster", F.expr("INT(id % 2)")).join(
        cluster_features_df, "cluster"
    )
    result_df = bundles.find_bundle_candidates(sales_df, clustered_df)
    assert result_df.count() == 150_000
    assert_rows_equal(
        result_df.filter("premium_code = '000002'").select(
            "rank", "fast_code", "n_receipts"
        ),
        [(1, "000009", 10), (2, "000001", 1), (3, "000003", 1)],
    )
