"""Check queries with no SQL equivalent against NumPy references on the sample tables."""

import json
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from shelfspark.operators import demand, profiles, silhouette
from shelfspark.queries import (
    clustering,
    lines,
    lines_sql,
    logs_sql,
    merchandising,
    merchandising_sql,
    products,
    products_sql,
    stored_segments,
    streams,
)
from shelfspark.schemas import FEATURES, PRODUCTS
from shelfspark.sources.exports import OutputFolder
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


@pytest.fixture(scope="module")
def current(run_sql):
    sql = "SELECT *, if(is_excise, 'excise', 'general') AS segment_group FROM product_stats"
    return brute_force.filter_valid_products(run_sql(sql).to_pandas())


@pytest.fixture(scope="module")
def stored(run_sql):
    return brute_force.filter_valid_products(run_sql("FROM prior_segments").to_pandas())


def join_query_result(expected_pdf: pd.DataFrame, result) -> pd.DataFrame:
    """Join ``result`` to ``expected_pdf`` on their shared columns, asserting a one-to-one match."""
    result = result.toPandas()
    merged = expected_pdf.merge(result, validate="one_to_one")
    assert len(merged) == len(expected_pdf) == len(result)
    return merged


def assert_within_rank_error(
    estimate: float, sorted_values: np.ndarray, quantile: float
) -> None:
    n = len(sorted_values)
    low = math.floor((quantile - 0.001) * n)
    high = math.ceil((quantile + 0.001) * n) + 1
    assert (
        sorted_values[max(low, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(high, n) - 1] + 1e-9
    )


def assert_curve_matches_brute_force(points: np.ndarray, curve: pd.DataFrame) -> None:
    curve = curve.sort_values("k")
    assert list(curve.k) == list(range(2, min(10, len(points) - 1) + 1))
    assert list(curve.k[curve.is_best]) == [curve.k[curve.silhouette.idxmax()]]
    assert curve.inertia.is_monotonic_decreasing
    is_estimated = len(np.unique(points, axis=0)) > silhouette.CELLS_PER_CLUSTER
    for row in curve.itertuples():
        distances = brute_force.squared_distances(
            points, np.array(json.loads(row.centres))
        )
        labels = distances.argmin(axis=1)
        assert set(labels) == set(range(row.k))
        assert row.inertia == pytest.approx(distances.min(axis=1).sum(), rel=1e-8)
        exact = brute_force.silhouettes(points, labels).mean()
        assert row.silhouette == pytest.approx(
            exact, abs=0.003 if is_estimated else 1e-7
        )
        brute_force.assert_good_fit(points, labels)


def test_segment_products(spark, data_dir, current):
    result = clustering.segment_products(spark, data_dir)
    brute_force.assert_good_segmentation(join_query_result(current, result))


def test_cluster_all_products(spark, data_dir, current):
    result = join_query_result(
        current, clustering.cluster_all_products(spark, data_dir)
    )
    brute_force.assert_good_segmentation(result.assign(segment_group="all"))
    assert set(result.optimal_k) == {result.cluster.nunique()}


@pytest.mark.parametrize(
    "query", [clustering.logs_to_segments, streams.stream_logs_to_segments]
)
def test_logs_to_segments_end_to_end(spark, data_dir, run_sql, query):
    result = query(spark, data_dir)
    assert_tables_equal(
        result.select(*PRODUCTS.names), run_sql(logs_sql.FEATURES_OF_LOGS)
    )
    brute_force.assert_good_segmentation(result.toPandas())


def test_logs_to_segment_summary(spark, data_dir, run_sql):
    summary = clustering.logs_to_segment_summary(spark, data_dir).toPandas()
    features = run_sql(logs_sql.FEATURES_OF_LOGS).to_pandas()
    populations = {
        "all": features,
        "general": features[~features.is_excise],
        "excise": features[features.is_excise],
    }
    for name, population in populations.items():
        rows = summary[summary.population == name].sort_values("cluster")
        points = brute_force.z_scores(population)
        centroids = np.array([json.loads(centroid) for centroid in rows.centre])
        labels = brute_force.squared_distances(points, centroids).argmin(axis=1)
        brute_force.assert_good_fit(points, labels)
        by_cluster = population.groupby(labels)
        assert list(rows.n_products) == list(by_cluster.size())
        assert np.allclose(
            rows.avg_quantity_sold, by_cluster.total_quantity_sold.mean()
        )
        assert np.allclose(rows.avg_revenue, by_cluster.total_revenue.mean())
        assert np.allclose(rows.avg_price, by_cluster.average_price.mean())
        assert np.allclose(
            rows.revenue_share * features.total_revenue.sum(),
            by_cluster.total_revenue.sum(),
        )


def test_segments_per_station(spark, data_dir, run_sql):
    features = brute_force.filter_valid_products(
        run_sql(lines_sql.STATION_FEATURES).to_pandas()
    )
    result = join_query_result(
        features, clustering.segments_per_station(spark, data_dir)
    )
    assert (result.is_excise == (result.segment_group == "excise")).all()
    for _, station in result.groupby("station"):
        brute_force.assert_good_segmentation(station)


def test_evaluate_k(spark, data_dir, current):
    curve = clustering.evaluate_k(spark, data_dir).toPandas()
    assert_curve_matches_brute_force(brute_force.z_scores(current), curve)


def test_evaluate_k_by_group(spark, data_dir, current):
    curves = clustering.evaluate_k_by_group(spark, data_dir).toPandas()
    for name, group in current.groupby("segment_group"):
        assert_curve_matches_brute_force(
            brute_force.z_scores(group), curves[curves.segment_group == name]
        )


def test_fit_kmeans(spark, data_dir, current):
    result = join_query_result(current, clustering.fit_kmeans(spark, data_dir))
    points = brute_force.z_scores(result)
    labels = result.cluster.to_numpy()
    assert set(labels) == set(range(5))
    brute_force.assert_good_fit(points, labels)
    offsets = points - brute_force.cluster_means(points, labels)[labels]
    assert np.allclose(result.squared_distance, (offsets**2).sum(axis=1), rtol=1e-9)


def test_restart_stability(spark, data_dir, current):
    runs = clustering.restart_stability(spark, data_dir).orderBy("restart").toPandas()
    assert list(runs.restart) == list(range(1, 21))
    assert list(runs.index[runs.is_best]) == [runs.inertia.idxmin()]
    points = brute_force.z_scores(current)
    distances = [
        brute_force.squared_distances(points, np.array(json.loads(text)))
        for text in runs.centres
    ]
    best_labels = distances[runs.inertia.idxmin()].argmin(axis=1)
    for run, run_distances in zip(runs.itertuples(), distances):
        labels = run_distances.argmin(axis=1)
        assert run.inertia == pytest.approx(run_distances.min(axis=1).sum(), rel=1e-8)
        assert run.adjusted_rand == pytest.approx(
            brute_force.adjusted_rand(labels, best_labels)
        )
        next_labels = brute_force.run_lloyd(
            points, brute_force.cluster_means(points, labels), limit=1
        )[0]
        assert (next_labels != labels).mean() <= 0.01


def test_log_transform_comparison(spark, data_dir, current):
    result = join_query_result(
        current, clustering.log_transform_comparison(spark, data_dir)
    )
    for labels, log_transform in (
        (result.cluster_log, True),
        (result.cluster_plain, False),
    ):
        assert set(labels) == {0, 1} and labels.mean() <= 0.5
        brute_force.assert_good_fit(
            brute_force.z_scores(result, log_transform), labels.to_numpy()
        )


def test_seasonal_shape_clusters(spark, data_dir, run_sql, tmp_path):
    sales = run_sql(
        """SELECT product_code, month(transaction_datetime) AS month, quantity
           FROM pos_lines WHERE year(transaction_datetime) = 2025"""
    ).to_pandas()
    units = sales.pivot_table("quantity", "product_code", "month", "sum", 0)
    units = units.reindex(columns=range(1, 13), fill_value=0)[units.sum(axis=1) > 0]
    expected = {
        "total_quantity_sold": units.sum(axis=1),
        "peak_month": units.idxmax(axis=1),
    }
    result = clustering.seasonal_shape_clusters(spark, data_dir, str(tmp_path))
    labels = join_query_result(
        pd.DataFrame(expected).reset_index(), result
    ).cluster.to_numpy()
    monthly_shares = units.div(units.sum(axis=1), axis=0).to_numpy()
    assert set(labels) == set(range(6))
    brute_force.assert_good_fit(monthly_shares, labels)
    exported_df = (
        OutputFolder(spark, tmp_path).read("mean_shapes").orderBy("cluster", "month")
    )
    assert np.allclose(
        exported_df.toPandas().share,
        brute_force.cluster_means(monthly_shares, labels).ravel(),
    )


def test_warm_start_segments(spark, data_dir, current, stored, tmp_path):
    result = join_query_result(
        current, stored_segments.warm_start_segments(spark, data_dir, str(tmp_path))
    )
    expected_progress = []
    for name, group in result.groupby("segment_group"):
        stored_group = stored[stored.segment_group == name]
        clusters = np.unique(stored_group.cluster)
        points = brute_force.z_scores(group, fitted_on=stored_group)
        initial_centroids = brute_force.cluster_means(
            brute_force.z_scores(stored_group), stored_group.cluster.to_numpy()
        )
        labels, centroids, iterations = brute_force.run_lloyd(points, initial_centroids)
        assert list(group.start_cluster) == list(
            clusters[brute_force.run_lloyd(points, initial_centroids, 1)[0]]
        )
        assert list(group.cluster) == list(clusters[labels])
        assert np.allclose(
            group.distance, np.linalg.norm(points - centroids[labels], axis=1)
        )
        expected_progress.append((name, iterations, True))
    assert_rows_equal(
        OutputFolder(spark, tmp_path).read("refit_progress"), expected_progress
    )


@pytest.mark.parametrize(
    "query, tolerance",
    [
        (stored_segments.silhouette_score, 1e-9),
        (stored_segments.approx_silhouette, 0.005),
    ],
)
def test_silhouettes(spark, data_dir, stored, query, tolerance):
    expected = []
    for name, group in stored.groupby("segment_group"):
        scores = brute_force.silhouettes(
            brute_force.z_scores(group), group.cluster.to_numpy()
        )
        for cluster in set(group.cluster):
            cluster_scores = scores[group.cluster == cluster]
            expected.append(
                (
                    name,
                    cluster,
                    len(cluster_scores),
                    cluster_scores.mean(),
                    scores.mean(),
                )
            )
    assert_rows_equal(query(spark, data_dir), expected, tolerance)


def test_principal_components(spark, data_dir, stored):
    points = brute_force.z_scores(stored)
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    assert_rows_equal(
        stored_segments.pca_components(spark, data_dir),
        [
            (n + 1, name, axes[n, i], variance_ratios[n])
            for n in (0, 1)
            for i, name in enumerate(FEATURES)
        ],
    )
    assert_rows_equal(
        stored_segments.pca_projection(spark, data_dir),
        list(zip(stored.product_code, stored.cluster, *(points @ axes.T).T)),
    )


def test_report_tables(spark, data_dir, run_sql, stored, tmp_path):
    report_df = stored_segments.report_tables(spark, data_dir, str(tmp_path))
    valid_products_sql = (
        f"(SELECT * FROM prior_segments WHERE {products_sql.IS_USABLE})"
    )
    chart_sql = {
        "top_by_quantity": products_sql.TOP_BY_QUANTITY,
        "top_by_revenue": products_sql.TOP_BY_REVENUE,
        "log_histograms": products_sql.LOG_HISTOGRAMS,
        "feature_box_stats": products_sql.FEATURE_BOX_STATS,
        "feature_correlation": products_sql.FEATURE_CORRELATION,
        "cluster_sizes": "SELECT cluster, count(*) AS n_products FROM product_stats GROUP BY ALL",
    }
    tables = {
        name: run_sql(sql.replace("product_stats", valid_products_sql))
        for name, sql in chart_sql.items()
    }
    tables["pca_projection"] = stored_segments.pca_projection(spark, data_dir).toArrow()
    expected = [
        (chart, "|".join(str(row[name]) for name in key_columns), measure, float(value))
        for chart, key_columns in stored_segments.CHART_KEYS.items()
        for row in tables[chart].to_pylist()
        for measure, value in row.items()
        if measure not in key_columns and not isinstance(value, str)
    ]
    assert_rows_equal(report_df, expected)
    curve = OutputFolder(spark, tmp_path).read("charts/k_curve").toPandas()
    assert_curve_matches_brute_force(brute_force.z_scores(stored), curve)


def test_frequent_product_sets(spark, data_dir, run_sql):
    baskets = run_sql(
        "SELECT list(product_code) FROM pos_lines GROUP BY transaction_uid"
    )
    expected = brute_force.frequent_sets(
        [set(codes) for (codes,) in collect_tuples(baskets)], 10
    )
    assert_rows_equal(merchandising.frequent_product_sets(spark, data_dir), expected)


def test_segment_names_and_reorder_points(spark, data_dir, run_sql, stored):
    segment_names = {}
    for _, group in stored.groupby("segment_group"):
        log_features = np.log1p(
            group[["transaction_count", "average_price", "total_revenue"]]
        )
        indexes = np.exp(
            log_features.groupby(group.cluster).mean() - log_features.mean()
        )
        for cluster, frequency, price, revenue in indexes.itertuples():
            fallback_name = profiles.STAPLES if frequency >= 1 else profiles.LONG_TAIL
            segment_names[cluster] = (
                profiles.PREMIUM if price >= 1.5 and revenue >= 1 else fallback_name
            )
    named_df = stored_segments.name_segments(spark, data_dir)
    assert dict(collect_tuples(named_df, "cluster", "segment_name")) == segment_names

    lead_times_sql = """SELECT product_code, lead_time_days FROM lead_times
        WHERE lead_time_days > 0 AND valid_from <= (SELECT max(transaction_datetime) FROM pos_lines)
        ORDER BY valid_from, lead_time_days"""
    lead_days = dict(collect_tuples(run_sql(lead_times_sql)))
    expected = []
    for code, cluster, mean, std, *_ in collect_tuples(
        run_sql(merchandising_sql.DAILY_DEMAND_STATS)
    ):
        name = segment_names.get(cluster, profiles.LONG_TAIL)
        days = lead_days.get(code, 7)
        safety_stock = (
            NormalDist().inv_cdf(demand.SERVICE_LEVELS[name]) * std * math.sqrt(days)
        )
        reorder_point = math.ceil(round(days * mean + safety_stock, 9))
        expected.append(
            (code, cluster, name, days, days * mean, safety_stock, reorder_point)
        )
    assert_rows_equal(merchandising.reorder_points(spark, data_dir), expected)


def test_store_action_plan_matches_component_queries(
    spark, data_dir, run_sql, tmp_path
):
    def to_lookup(table, *columns):
        return {key: values for key, *values in collect_tuples(table, *columns)}

    def query_product_lookup(sql, *columns):
        return to_lookup(run_sql(sql), "product_code", *columns)

    advice_columns = (
        "segment_name",
        "stock_advice",
        "shelf_advice",
        "promotion_advice",
    )
    advice = to_lookup(
        stored_segments.name_segments(spark, data_dir), "cluster", *advice_columns
    )
    sold_products = query_product_lookup(
        lines_sql.PRODUCT_FEATURES, "product_name", "total_revenue"
    )
    prior_products = query_product_lookup(
        "SELECT *, 0 AS revenue FROM prior_segments", "product_name", "revenue"
    )
    clusters = query_product_lookup("FROM prior_segments", "cluster")
    reorder_points = to_lookup(
        merchandising.reorder_points(spark, data_dir), "product_code", "reorder_point"
    )
    uplifts = query_product_lookup(merchandising_sql.PROMOTION_RESPONSE, "uplift")
    top_bundles = run_sql(
        f"FROM ({merchandising_sql.BUNDLE_CANDIDATES}) WHERE rank = 1"
    )
    bundle_partners = to_lookup(top_bundles, "premium_code", "fast_code")
    delisting_candidates = query_product_lookup(merchandising_sql.DELISTING_SHORTLIST)

    expected = []
    for code, name_and_revenue in (prior_products | sold_products).items():
        (cluster,) = clusters.get(code, [None])
        plan_values = (
            reorder_points.get(code, [0])
            + uplifts.get(code, [None])
            + bundle_partners.get(code, [None])
        )
        segment = cluster, *advice.get(cluster, [None] * 4)
        expected.append(
            (
                code,
                *name_and_revenue,
                *segment,
                *plan_values,
                code in delisting_candidates,
            )
        )
    assert_rows_equal(
        merchandising.store_action_plan(spark, data_dir, tmp_path), expected
    )

    part_files = sorted((tmp_path / "action_plan").glob("part-*"))
    assert pd.concat(map(pd.read_csv, part_files)).revenue.is_monotonic_decreasing
    assert OutputFolder(spark, tmp_path).read("named_segments").count() == len(advice)


def test_approx_dataset_overview(spark, data_dir, run_sql):
    exact = run_sql(
        """SELECT ['station_month', 'station', 'month', 'all'][grouping(station, month) + 1],
               station, month, count(*), count(DISTINCT transaction_uid),
               count(DISTINCT product_code)
           FROM (SELECT *, date_trunc('month', transaction_datetime)::DATE AS month FROM pos_lines)
           GROUP BY CUBE (station, month)"""
    )
    estimates = {
        row[:4]: row[4:]
        for row in collect_tuples(lines.approx_dataset_overview(spark, data_dir))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.03, abs=2)
        for row in collect_tuples(exact)
    }


def test_approx_line_quartiles(spark, data_dir, run_sql):
    rows = lines.approx_line_quartiles(spark, data_dir).collect()
    sql = "SELECT * REPLACE (epoch(transaction_datetime) AS transaction_datetime) FROM pos_lines"
    lines_pdf = run_sql(sql).to_pandas()
    assert len(rows) == 5
    for row in rows:
        sorted_values = np.sort(lines_pdf[row.column_name].dropna())
        assert (row.n, row.minimum, row.maximum) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_within_rank_error(estimate, sorted_values, quantile)


def test_approx_feature_box_stats(spark, data_dir, current):
    rows = products.approx_feature_box_stats(spark, data_dir).collect()
    assert len(rows) == 2 * len(FEATURES)
    for row in rows:
        points = brute_force.z_scores(
            current[current.segment_group == row.segment_group]
        )
        sorted_values = np.sort(points[:, FEATURES.index(row.feature)])
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_within_rank_error(estimate, sorted_values, quantile)
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-12
        inliers = sorted_values[
            (sorted_values >= row.q1 - iqr_margin)
            & (sorted_values <= row.q3 + iqr_margin)
        ]
        assert (row.n, row.n_outliers) == (
            len(sorted_values),
            len(sorted_values) - len(inliers),
        )
        assert (row.whisker_low, row.whisker_high) == pytest.approx(
            (inliers[0], inliers[-1])
        )
