"""Tests for K-Means, silhouettes and segmentation, from tiny degenerate to multi-block groups."""

import json

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from shelfspark import Settings, runtime
from shelfspark.operators import (
    features,
    fixed_k,
    kmeans,
    scaling,
    segmentation,
    silhouette,
)
from shelfspark.operators.passes import init_group_states
from shelfspark.operators.point_blocks import PointBlocks
from tests.support import brute_force
from tests.support.builders import (
    make_product_blobs,
    clustered,
    line,
    lines,
    make_product,
    products,
    make_six_product_lines,
)
from tests.support.compare import assert_rows_equal, collect_tuples

GROUP_COLUMNS = ["segment_group"]
POOLED_SETTINGS = Settings(separate_excise=False)


def collect_cluster_members(labelled_df) -> set[str]:
    members_df = labelled_df.groupBy("cluster").agg(
        F.sort_array(F.collect_list("product_code"))
    )
    return {"".join(codes) for _, codes in members_df.collect()}


def make_1d_points_df(spark, *labelled_positions):
    rows = [
        ("all", cluster, [float(position)]) for cluster, position in labelled_positions
    ]
    return spark.createDataFrame(
        rows, "segment_group STRING, cluster INT, point ARRAY<DOUBLE>"
    )


def test_k_sweep_matches_brute_force_optima(spark):
    result = segmentation.segment(
        features.product_features(make_six_product_lines()), POOLED_SETTINGS
    )
    assert_rows_equal(
        result.scores.select("k", "inertia", "silhouette", "is_best"),
        [
            (2, 20.113488, 0.267574, True),
            (3, 10.229463, 0.192390, False),
            (4, 4.365924, 0.219329, False),
            (5, 0.990550, 0.158736, False),
        ],
        tolerance=1e-6,
    )
    assert collect_cluster_members(result.products) == {"ACDEF", "B"}


def test_excise_goods_are_clustered_separately_and_numbered_last(spark):
    result = segmentation.segment(features.product_features(make_six_product_lines()))
    assert collect_cluster_members(result.products) == {"AF", "C", "DE", "B"}
    profiles_pdf = result.profiles().orderBy("cluster").toPandas()
    assert list(profiles_pdf.cluster) == [0, 1, 2, 3]
    assert list(profiles_pdf.segment_group) == [
        "general",
        "general",
        "general",
        "excise",
    ]
    assert profiles_pdf.avg_quantity_sold[:3].is_monotonic_decreasing
    assert profiles_pdf.revenue_share.sum() == pytest.approx(1)


def test_groups_without_valid_k_fall_back_to_single_cluster(spark):
    identical_rows = [make_product(code) for code in "ABCD"]
    excise_rows = [
        make_product("X", 1, is_excise=True),
        make_product("Y", 9, is_excise=True),
    ]
    result = segmentation.segment(
        products(*identical_rows, *excise_rows, make_product("Z", average_price=None))
    )
    assert collect_cluster_members(result.products) == {"ABCD", "XY"}
    assert collect_tuples(result.set_aside, "product_code") == [("Z",)]
    with pytest.raises(ValueError, match="Not enough distinct products"):
        segmentation.require_valid_k(result.scores, Settings())


def test_segment_handles_excise_only_and_empty_input(spark):
    excise_result = segmentation.segment(products(make_product("X", is_excise=True)))
    assert collect_tuples(excise_result.products, "cluster", "segment_group") == [
        (0, "excise")
    ]
    assert segmentation.segment(products()).products.count() == 0


def test_k_is_capped_at_distinct_point_count(spark):
    products_df = products(
        *(
            make_product(f"{level}{suffix}", level)
            for level in (1, 5, 9)
            for suffix in "abcd"
        )
    )
    assert_rows_equal(
        segmentation.compute_k_scores(products_df)
        .where("is_best OR k > 2")
        .select("k", "inertia", "silhouette"),
        [(3, 0.0, 1.0)],
    )
    labelled_df, _ = fixed_k.fit_product_clusters(products_df, k=5)
    assert_rows_equal(
        labelled_df.select("cluster", "squared_distance"),
        [(n, 0.0) for n in range(3)] * 4,
    )


def test_restarts_agree_on_single_distinct_point(spark):
    runs_df = fixed_k.evaluate_restart_stability(
        products(make_product("A"), make_product("B")), 5, Settings(restarts=2)
    )
    assert_rows_equal(
        runs_df.drop("centres"), [(1, 0.0, 1.0, True), (2, 0.0, 1.0, False)]
    )


@pytest.fixture(scope="module")
def large(spark):
    """Build overlapping clusters spanning several blocks; a third of products have identical features."""
    rows = make_product_blobs([2500, 1500, 800, 40], spread=1.2)
    return clustered(
        *rows, *(make_product(f"same{n}", 20, cluster=1) for n in range(2400))
    )


def test_multi_block_fit_is_near_optimal_and_independent_of_row_order(large):
    settings = Settings(k_max=5, restarts=5)
    baseline = segmentation.segment(large, settings)
    reordered = segmentation.segment(
        large.orderBy(F.desc("monthly_cv")).repartition(5), settings
    )
    assert sorted(collect_tuples(baseline.scores)) == sorted(
        collect_tuples(reordered.scores)
    )
    assert sorted(collect_tuples(baseline.products)) == sorted(
        collect_tuples(reordered.products)
    )
    labelled_pdf = baseline.products.toPandas()
    brute_force.assert_good_fit(
        brute_force.z_scores(labelled_pdf), labelled_pdf.cluster.to_numpy()
    )


def test_blocks_split_large_groups_and_deduplicate_points(large):
    with PointBlocks(scaling.scale(large), GROUP_COLUMNS) as blocks:
        block_sizes = (
            blocks.rows.groupBy("block").agg(F.count("*"), F.sum("weight")).collect()
        )
    assert max(row_count for _, row_count, _ in block_sizes) < 1200
    assert sum(weight for _, _, weight in block_sizes) == large.count()


def test_multi_block_silhouettes_match_brute_force(large):
    products_pdf = large.toPandas()
    scores = brute_force.silhouettes(
        brute_force.z_scores(products_pdf), products_pdf.cluster.to_numpy()
    )
    expected = [
        ("general", cluster, len(rows), scores[rows.index].mean(), scores.mean())
        for cluster, rows in products_pdf.groupby("cluster")
    ]
    scaled_df = scaling.scale(large)
    assert_rows_equal(silhouette.exact_silhouettes(scaled_df, GROUP_COLUMNS), expected)
    assert_rows_equal(
        silhouette.estimated_silhouettes(scaled_df, GROUP_COLUMNS),
        expected,
        tolerance=0.003,
    )


@pytest.mark.parametrize(
    "sizes, settings, error",
    [
        ([5, 4], POOLED_SETTINGS, 1e-6),
        ([6000, 3500, 1200, 15], Settings(k_min=3, k_max=5, restarts=8), 0.003),
        ([900, 600], Settings(k_max=3, restarts=8, silhouette_method="exact"), 1e-6),
    ],
    ids=["a tiny group", "over ten thousand points", "exact"],
)
def test_every_k_converges_near_optimum_and_is_scored_on_all_points(
    spark, sizes, settings, error
):
    products_df = products(*make_product_blobs(sizes, spread=1.2))
    points = brute_force.z_scores(products_df.toPandas())
    scores_pdf = (
        segmentation.compute_k_scores(products_df, settings).orderBy("k").toPandas()
    )
    assert list(scores_pdf.k) == list(
        range(settings.k_min, min(settings.k_max + 1, sum(sizes)))
    )
    assert set(scores_pdf.silhouette_method) == {settings.silhouette_method}
    assert scores_pdf.inertia.is_monotonic_decreasing
    assert scores_pdf.is_best.argmax() == scores_pdf.silhouette.argmax()
    for run in scores_pdf.itertuples():
        distances = brute_force.squared_distances(
            points, np.array(json.loads(run.centres))
        )
        labels = distances.argmin(axis=1)
        brute_force.assert_good_fit(points, labels)
        assert run.inertia == pytest.approx(distances.min(axis=1).sum())
        assert (
            abs(run.silhouette - brute_force.silhouettes(points, labels).mean())
            <= error
        )


def test_every_restart_converges_to_cluster_means_with_zero_tolerance(large):
    points = brute_force.z_scores(large.toPandas())
    for run in fixed_k.evaluate_restart_stability(
        large, 4, Settings(restarts=4, tolerance=0)
    ).collect():
        centres = np.array(json.loads(run.centres))
        assert np.allclose(
            brute_force.run_lloyd(points, centres)[1], centres, atol=1e-7
        )


@pytest.mark.parametrize(
    "score", [silhouette.exact_silhouettes, silhouette.estimated_silhouettes]
)
def test_silhouettes_use_euclidean_distance_and_handle_degenerate_clusters(
    spark, score
):
    pairs_df = make_1d_points_df(spark, (0, 0), (0, 1), (7, 4), (7, 6)).withColumn(
        "segment_group", F.lit("pairs")
    )
    coincident_df = make_1d_points_df(
        spark, (0, 0.3), (0, 0.3), (1, 0.3), (1, 0.3), (2, 5)
    )
    single_cluster_df = make_1d_points_df(spark, (4, 1), (4, 2)).withColumn(
        "segment_group", F.lit("alone")
    )
    cluster_0_score = (4 / 5 + 3 / 4) / 2
    cluster_7_score = (1.5 / 3.5 + 3.5 / 5.5) / 2
    assert_rows_equal(
        score(pairs_df.union(coincident_df).union(single_cluster_df), GROUP_COLUMNS),
        [
            ("pairs", 0, 2, cluster_0_score, (cluster_0_score + cluster_7_score) / 2),
            ("pairs", 7, 2, cluster_7_score, (cluster_0_score + cluster_7_score) / 2),
            *(
                ("all", cluster, size, 0.0, 0.0)
                for cluster, size in enumerate([2, 2, 1])
            ),
            ("alone", 4, 2, None, None),
        ],
    )


def fit_1d_kmeans(spark, positions, *initial_centres, settings=POOLED_SETTINGS):
    """Run 1-D K-Means once per set of initial centres and return ``{k: (inertia, centres)}``."""
    centre_arrays = [
        np.array(centres, float)[None, :, None] for centres in initial_centres
    ]
    with PointBlocks(
        make_1d_points_df(spark, *((0, x) for x in positions)), GROUP_COLUMNS
    ) as blocks:
        search_states = init_group_states(
            blocks, blocks.groups, lambda _: kmeans.init_search_state(*centre_arrays)
        )
        kmeans.run_until_converged(search_states, settings)
        search_states.change(kmeans.winners)
        rows = search_states.results(kmeans.report, kmeans.BEST_RUNS_SCHEMA).collect()
    return {row.k: (row.inertia, [x for (x,) in row.centres]) for row in rows}


def test_empty_cluster_is_reinitialised_at_farthest_point(spark):
    positions = (0, 1, 10, 11, 40)
    initial_centres = [5, 900, 999]
    assert fit_1d_kmeans(spark, positions, initial_centres) == {
        3: (1, [40.0, 10.5, 0.5])
    }
    _, early_stop_centres = fit_1d_kmeans(
        spark, positions, initial_centres, settings=Settings(max_iterations=1)
    )[3]
    assert (
        len({np.abs(np.subtract(early_stop_centres, x)).argmin() for x in positions})
        == 3
    )


def test_refits_from_previous_k_when_inertia_increases(spark):
    fits_by_k = fit_1d_kmeans(spark, (0, 1, 2, 100, 200), [1, 100, 200], [0, 1, 2, 150])
    assert (fits_by_k[3][0], fits_by_k[4][0]) == (2, 0.5)


def test_stations_are_segmented_independently(spark):
    settings = Settings(k_max=4, restarts=3)
    north_df = products(
        *make_product_blobs([20, 20, 20], seed=1),
        *make_product_blobs([5, 5], seed=2, is_excise=True),
    )
    south_df = products(*make_product_blobs([30, 9], seed=3))
    combined_df = north_df.withColumn("station", F.lit("N")).union(
        south_df.withColumn("station", F.lit("S"))
    )
    null_station_df = south_df.withColumn("station", F.lit(None))
    combined_result = segmentation.segment(
        combined_df.union(null_station_df), settings, within=["station"]
    )
    assert combined_result.set_aside.count() == 39
    north_result = segmentation.segment(north_df, settings)
    assert_rows_equal(
        combined_result.products.where("station = 'N'").drop("station"),
        collect_tuples(north_result.products),
    )
    summary_df = (
        combined_result.profiles()
        .groupBy("station")
        .agg(F.max("cluster"), F.sum("revenue_share"))
    )
    assert_rows_equal(summary_df, [("N", 4, 1.0), ("S", 1, 1.0)])


def scaled_two_station_products():
    north_df = products(*make_product_blobs([900, 600], 1, 1.0))
    south_df = products(*make_product_blobs([30, 9], seed=3))
    combined_df = north_df.withColumn("station", F.lit("N")).union(
        south_df.withColumn("station", F.lit("S"))
    )
    return runtime.materialize(scaling.scale(combined_df, ["station"]))


def test_single_block_stations_are_shuffled_only_once(spark, monkeypatch):
    original_partition_by = RDD.partitionBy
    shuffle_calls = []
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *args: shuffle_calls.append(1) or original_partition_by(*args),
    )
    scores_df = segmentation.sweep_k(
        scaled_two_station_products(), ["station"], Settings(k_max=3, restarts=2)
    )
    assert scores_df.count() == 4 and len(shuffle_calls) == 1


def test_oversized_station_is_split_without_changing_fit(spark, monkeypatch):
    scaled_df = scaled_two_station_products()
    settings = Settings(k_max=2, restarts=2)

    def collect_k_scores():
        scores_df = segmentation.sweep_k(scaled_df, ["station"], settings)
        return collect_tuples(scores_df, "station", "k", "inertia", "silhouette")

    single_block_scores = collect_k_scores()
    monkeypatch.setattr("shelfspark.operators.point_blocks._FULL_BLOCK", 1_024)
    with PointBlocks(scaled_df, ["station"], many_groups=True) as blocks:
        assert_rows_equal(
            blocks.groups.select("station", "n_blocks"), [("N", 2), ("S", 1)]
        )
    assert_rows_equal(collect_k_scores(), single_block_scores)


def test_clustering_without_log_transform_only_isolates_outlier(spark):
    levels = [1, 2, 3, 2, 1000, 2000, 3000, 100_000]
    comparison_df = fixed_k.compare_log_transform(
        products(*(make_product(f"{n}", x) for n, x in enumerate(levels)))
    )
    assert_rows_equal(
        comparison_df, [(f"{n}", int(n >= 4), int(n == 7)) for n in range(8)]
    )


def test_seasonality_clustering_ignores_volume_and_other_years(spark):
    def make_sale(code, month, units, year=2025):
        return line(code, time=f"{year}-{month:02d}-15 08:00:00", quantity=units)

    sales_df = lines(
        *(
            make_sale("A", 3, 1),
            make_sale("A", 12, 1),
            make_sale("B", 3, 70),
            make_sale("B", 12, 70),
            make_sale("C", 7, 2),
        ),
        *(
            make_sale("C", 1, 99, 2024),
            make_sale("D", 1, 0),
            make_sale("E", 1, 5, 2026),
        ),
    )
    labelled_df, _ = fixed_k.cluster_by_seasonality(sales_df)
    assert_rows_equal(labelled_df, [("A", 2, 3, 0), ("B", 140, 3, 0), ("C", 2, 7, 1)])


@pytest.mark.parametrize(
    "changes",
    [
        *(
            {"k_min": 1},
            {"k_min": 5, "k_max": 4},
            {"restarts": 0},
            {"features": ()},
            {"seed": -1},
        ),
        *({"tolerance": -1.0}, {"silhouette_method": "guess"}),
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings(**changes)
