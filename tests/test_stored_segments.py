"""Tests for profiling, applying and refitting a stored segmentation."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from shelfspark import Settings, schemas
from shelfspark.operators import centroids, profiles, warm_start
from shelfspark.operators.segment_model import SegmentModel, compute_segment_migration
from tests.support.builders import clustered, make_product, products, table
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples

# With these settings and prior-year feature values of 0 and 20, the z-score is (value - 10) / 10.
SINGLE_FEATURE_SETTINGS = Settings(features=("monthly_cv",), log_transform=False)


def prior_clustered_products():
    return clustered(
        make_product("A", 0, 7),
        make_product("B", 0, 7),
        make_product("C", 20, 3),
        make_product("D", 20, 3),
    )


def current_products():
    return products(
        make_product("A", 4),
        make_product("B", 10),
        make_product("C", 5, monthly_cv=math.nan),
        make_product("N", 50),
        make_product("X", 1, is_excise=True),
    )


def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_cluster_id(spark):
    assigned_df = SegmentModel.from_labels(
        prior_clustered_products(), SINGLE_FEATURE_SETTINGS
    ).assign(current_products())
    assert_rows_equal(
        assigned_df.select("product_code", "cluster", "distance"),
        [
            ("A", 7, 0.4),
            ("B", 3, 1.0),
            ("C", None, None),
            ("N", 3, 3.0),
            ("X", None, None),
        ],
    )
    assert_rows_equal(
        compute_segment_migration(prior_clustered_products(), assigned_df),
        [
            (7, 7, "stayed", 1, 0, 4),
            (7, 3, "moved", 1, 0, 10),
            (3, None, "gone", 2, 40, 5),
            (None, 3, "new", 1, 0, 50),
        ],
    )


def test_model_round_trips_through_tables_and_rejects_mismatched_settings(spark):
    model = SegmentModel.from_labels(prior_clustered_products())
    restored = SegmentModel.from_tables(*model.as_tables().values())
    assert_tables_equal(
        restored.assign(current_products()), model.assign(current_products())
    )
    with pytest.raises(PySparkException, match="does not match the settings"):
        SegmentModel.from_tables(
            *model.as_tables().values(), SINGLE_FEATURE_SETTINGS
        ).scaler.statistics.collect()


def test_refit_updates_centroids_until_assignments_converge(spark):
    model = SegmentModel.from_labels(
        prior_clustered_products(), SINGLE_FEATURE_SETTINGS
    )
    products_df = products(
        make_product("A", 8),
        make_product("B", 11),
        make_product("C", 40),
        make_product("X", is_excise=True),
    )
    result = warm_start.refit(model, products_df)
    assert_rows_equal(
        result.products.select("product_code", "start_cluster", "cluster", "distance"),
        [
            ("A", 7, 7, 0.15),
            ("B", 3, 7, 0.15),
            ("C", 3, 3, 0.0),
            ("X", None, None, None),
        ],
    )
    assert collect_tuples(result.progress) == [("general", 3, True)]


def test_refit_keeps_empty_cluster_centroid_and_stops_at_max_iterations(spark):
    single_iteration_settings = Settings(
        features=("monthly_cv",), log_transform=False, max_iterations=1
    )
    result = warm_start.refit(
        SegmentModel.from_labels(prior_clustered_products(), single_iteration_settings),
        products(make_product("A", 30)),
    )
    assert_rows_equal(
        result.model.as_tables()["centres"].select("cluster", "centre_scaled"),
        [(3, 2.0), (7, -1.0)],
    )
    assert collect_tuples(result.progress) == [("general", 1, False)]


def test_computes_centroids_inertia_and_exemplars_from_stored_labels(spark):
    clustered_df = clustered(
        make_product("B", 0, 1),
        make_product("A", 20, 1),
        make_product("C", 0, 2),
        make_product("D", 20, 5),
    )
    assert_rows_equal(
        centroids.build_centroid_table(clustered_df, SINGLE_FEATURE_SETTINGS).drop(
            "segment_group", "feature"
        ),
        [(1, 2, 0.0, 10.0), (2, 1, -1.0, 0.0), (5, 1, 1.0, 20.0)],
    )
    assert_rows_equal(
        centroids.build_inertia_table(clustered_df, SINGLE_FEATURE_SETTINGS).drop(
            "segment_group"
        ),
        [(1, 2, 2.0, 2.0), (2, 1, 0.0, 2.0), (5, 1, 0.0, 2.0)],
    )
    assert_rows_equal(
        centroids.find_exemplars(clustered_df, 1, SINGLE_FEATURE_SETTINGS).select(
            "product_code", "distance"
        ),
        [("A", 1.0), ("C", 0.0), ("D", 0.0)],
    )


def test_profiles_ignore_missing_prices(spark):
    clustered_df = clustered(
        make_product("A", 2, 4),
        make_product("B", 4, 4, average_price=math.nan),
        make_product("C", 6, 1, average_price=None, is_excise=True),
    )
    columns = (
        "cluster",
        "avg_revenue",
        "avg_price",
        "revenue_share",
        "segment_group",
        "revenue_rank",
    )
    assert_rows_equal(
        profiles.build_cluster_profiles(clustered_df).select(*columns),
        [(4, 3.0, 2.0, 0.5, "general", 2), (1, 6.0, None, 0.5, "excise", 1)],
    )
    zero_revenue_df = profiles.build_cluster_profiles(clustered(make_product("A", 0)))
    assert collect_tuples(zero_revenue_df, "revenue_share") == [(None,)]


def test_segments_are_named_within_their_group(spark):
    def make_cluster_product(cluster, transaction_count, price, **overrides):
        metrics = dict(
            transaction_count=transaction_count,
            average_price=price,
            total_revenue=transaction_count * price,
        )
        return make_product(f"{cluster}", cluster=cluster, **metrics, **overrides)

    clustered_df = clustered(
        make_cluster_product(0, 900, 3000),
        make_cluster_product(1, 20, 200_000),
        make_cluster_product(2, 2, 40_000),
        make_cluster_product(3, 100_000, 2000),
        make_cluster_product(4, 50, 30_000, is_excise=True),
        make_product("5", cluster=5, average_price=None),
    )
    rows = profiles.name_segments(clustered_df).orderBy("cluster").collect()
    staples = profiles.STAPLES
    premium = profiles.PREMIUM
    long_tail = profiles.LONG_TAIL
    assert [row.segment_name for row in rows] == [
        staples,
        premium,
        long_tail,
        staples,
        staples,
        long_tail,
    ]
    assert all(
        row.stock_advice and row.shelf_advice and row.promotion_advice for row in rows
    )
    assert [row.cluster for row in rows if "legal limits" in row.promotion_advice] == [
        4
    ]


def test_category_mix_uses_latest_complete_listing_per_product(spark):
    listings = [
        ("A", 1, "old", "old"),
        ("A", 2, " food\u00a0", "tea"),
        ("A", 2, "FOOD", "Water"),
        ("A", 3, "food", "\t"),
        ("C", 1, "Food", "TEA"),
        ("C", 1, "Food", "TEA"),
        ("D", 1, None, "TEA"),
        (None, 4, "total", "total"),
    ]
    reports_df = table(
        [
            dict(
                product_code=code,
                report_month=date(2025, month, 1),
                division=division,
                category=category,
            )
            for code, month, division, category in listings
        ],
        schemas.MONTHLY_REPORTS,
    )
    assert_rows_equal(
        profiles.compute_category_mix(prior_clustered_products(), reports_df),
        [
            (7, "FOOD", "TEA", 1, 0, None),
            (7, None, None, 1, 0, None),
            (3, "FOOD", "TEA", 1, 20, 0.5),
            (3, None, None, 1, 20, 0.5),
        ],
    )
