"""Edge-case tests for product feature validation, scaling and chart tables."""

import math

import numpy as np
import pytest

from shelfspark import Settings
from shelfspark.operators import charts, features, scaling
from shelfspark.operators.projection import PrincipalComponents
from tests.support.builders import (
    clustered,
    make_product,
    products,
    make_six_product_lines,
)
from tests.support.compare import assert_rows_equal, collect_tuples

REVENUE_ONLY_SETTINGS = Settings(features=("total_revenue",), log_transform=False)


def make_products_with_prices(*prices):
    return products(
        *(
            make_product(f"{n}", n + 1, average_price=price)
            for n, price in enumerate(prices)
        )
    )


def make_products_with_revenues(*revenues):
    return products(
        *(
            make_product(f"{n:02d}", total_revenue=revenue)
            for n, revenue in enumerate(revenues)
        )
    )


def test_validation_counts_each_value_in_exactly_one_category(spark):
    report_df = scaling.validate_features(
        make_products_with_prices(None, math.nan, math.inf, -math.inf, -0.5, 0, 3)
    )
    assert collect_tuples(report_df.filter("NOT passed")) == [
        ("average_price", 1, 1, 2, 1, 2, False)
    ]
    assert (
        collect_tuples(scaling.validate_features(products()), "n_valid", "passed")
        == [(0, True)] * 8
    )


def test_strict_mode_raises_instead_of_dropping_invalid_products(spark):
    assert (
        scaling.scale(
            make_products_with_prices(None, math.nan, math.inf, -0.5, 0, 3)
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="average_price has 1 null, NaN or infinite"):
        scaling.scale(
            make_products_with_prices(math.nan, 1), settings=Settings(strict=True)
        )
    with pytest.raises(ValueError, match="non-negative"):
        scaling.scale(make_products_with_prices(-1, 1), settings=Settings(strict=True))
    assert (
        scaling.scale(
            make_products_with_prices(-1, 1),
            settings=Settings(strict=True, log_transform=False),
        ).count()
        == 2
    )


def test_scaling_uses_population_stddev(spark):
    scores_df = scaling.select_z_scores(
        scaling.scale(
            make_products_with_revenues(0, 1, 4, 6), settings=REVENUE_ONLY_SETTINGS
        ),
        REVENUE_ONLY_SETTINGS,
    )
    values = np.array([0, 1, 4, 6])
    assert_rows_equal(
        scores_df, list(zip(["00", "01", "02", "03"], (values - 2.75) / values.std()))
    )


def test_constant_feature_scales_to_exactly_zero(spark):
    scores_df = scaling.select_z_scores(
        scaling.scale(make_products_with_prices(*[0.1] * 49).repartition(7))
    )
    assert set(collect_tuples(scores_df, "z_average_price")) == {(0.0,)}


def test_empty_population_has_no_statistics(spark):
    stats_df = scaling.compute_statistics_by_population(make_products_with_prices(2))
    assert set(collect_tuples(stats_df, "population", "std")) == {
        ("all", 0.0),
        ("general", 0.0),
    }


def test_top_n_breaks_ties_by_revenue_and_product_code(spark):
    df = make_products_with_revenues(5, 9, 9, 5)
    assert_rows_equal(
        charts.top_by_revenue(df, 3).select("rank", "product_code"),
        [(1, "01"), (2, "02"), (3, "00")],
    )
    assert collect_tuples(charts.top_by_quantity(df, 1), "product_code") == [("01",)]


def test_revenue_concentration_includes_negative_revenue(spark):
    assert_rows_equal(
        charts.revenue_concentration(make_products_with_revenues(-2, 6, 6, 0)),
        [
            ("01", 1, 6, 6, 0.25, 0.6),
            ("02", 2, 6, 12, 0.5, 1.2),
            ("03", 3, 0, 12, 0.75, 1.2),
            ("00", 4, -2, 10, 1.0, 1.0),
        ],
    )
    assert collect_tuples(
        charts.revenue_concentration(make_products_with_revenues(0)), "revenue_share"
    ) == [(None,)]


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    histograms_df = charts.log_histograms(
        make_products_with_revenues(0, -4, *(10**power for power in range(11)))
    )
    assert_rows_equal(
        histograms_df.filter("n_products > 0").select("feature", "bin", "n_products"),
        [
            ("total_quantity_sold", 1, 13),
            *(
                ("total_revenue", bin_number, 1)
                for bin_number in [*range(1, 50, 5), 50]
            ),
        ],
    )
    assert histograms_df.count() == 51
    assert charts.log_histograms(products(make_product("A", 0))).count() == 0


def test_whiskers_end_at_last_value_within_iqr_fences(spark):
    values = np.array([-50, 4, 10, 11, 12, 13, 14, 20, 21])
    z = dict(zip(values, (values - values.mean()) / values.std()))
    scaled_df = scaling.scale(
        make_products_with_revenues(*values.tolist()), settings=REVENUE_ONLY_SETTINGS
    )
    assert_rows_equal(
        charts.compute_box_stats(scaled_df, REVENUE_ONLY_SETTINGS),
        [("total_revenue", z[10], z[12], z[14], z[4], z[20], 2)],
    )
    assert_rows_equal(
        charts.find_outliers(scaled_df, REVENUE_ONLY_SETTINGS).select(
            "raw_value", "side"
        ),
        [(-50.0, "low"), (21.0, "high")],
    )


def test_box_stats_handle_constant_features_and_empty_input(spark):
    assert set(
        collect_tuples(
            charts.compute_box_stats(
                scaling.scale(make_products_with_revenues(1, 1))
            ).drop("feature")
        )
    ) == {(0,) * 6}
    assert (
        charts.compute_box_stats(scaling.scale(make_products_with_prices(None))).count()
        == 0
    )


def test_correlations_use_pairwise_complete_observations(spark):
    correlations_df = charts.compute_correlations(
        make_products_with_prices(4, -1, math.inf, 0, None)
    )
    by_pair = {row[:2]: row[2:] for row in collect_tuples(correlations_df)}
    expected = (np.corrcoef([1, 2, 4], [4, -1, 0])[0, 1], 3)
    assert by_pair["average_price", "active_days"] == pytest.approx(expected)
    assert (
        by_pair["active_days", "average_price"]
        == by_pair["average_price", "active_days"]
    )
    assert by_pair["active_days", "total_revenue"] == pytest.approx((1, 5))


def test_correlations_are_null_without_variance(spark):
    for df in (
        make_products_with_revenues(1, 1, 1),
        make_products_with_prices(None),
        products(),
    ):
        assert collect_tuples(charts.compute_correlations(df), "r") == [(None,)] * 64


def test_explained_variance_on_six_product_sample(spark):
    pca = PrincipalComponents.fit(
        scaling.scale(features.product_features(make_six_product_lines()))
    )
    assert pca.variance_ratios == pytest.approx([0.593614, 0.280477], abs=1e-6)


def test_principal_components_on_degenerate_input(spark):
    identical_df = scaling.scale(clustered(make_product("A"), make_product("B")))
    pca = PrincipalComponents.fit(identical_df)
    assert pca.variance_ratios == [None, None]
    assert set(collect_tuples(pca.project(identical_df), "pc1", "pc2")) == {(0, 0)}
    with pytest.raises(ValueError, match="no cluster column"):
        pca.project(identical_df.drop("cluster"))
    with pytest.raises(ValueError, match="two usable products"):
        PrincipalComponents.fit(scaling.scale(make_products_with_prices(1, None)))
