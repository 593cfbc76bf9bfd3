"""K-means clustering with a fixed k, and experiments that evaluate its robustness."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.functions.vectors import array_expr, map_coordinates_expr
from shelfspark.operators import kmeans
from shelfspark.operators.centroids import (
    compute_centroids,
    with_distance_to_assigned_centroid,
    with_nearest_centroid,
)
from shelfspark.operators.cleaning import in_year_expr
from shelfspark.operators.point_blocks import PointBlocks
from shelfspark.operators.scaling import (
    SEGMENT_GROUP_KEYS,
    Scaler,
    scale,
    filter_usable_products,
    with_segment_group,
)
from shelfspark.operators.segment_model import SegmentModel
from shelfspark.settings import DEFAULTS, Settings

_MONTHS_PER_YEAR = 12


def cluster_points(
    points: DataFrame, keys: Sequence[str], k: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each ``point`` a ``cluster``, using the best restart in each ``keys`` group."""
    with PointBlocks(points, keys, settings.seed) as blocks:
        searches = kmeans.fit(blocks, kmeans.single_k_expr(k), settings)
        searches.change(kmeans.winners)
        centroids = kmeans.explode_centres(
            searches.results(kmeans.report, kmeans.BEST_RUNS_SCHEMA), keys
        )
    labelled = with_nearest_centroid(points, centroids, keys)
    return runtime.materialize(labelled.drop("distance"))


def fit_product_clusters(
    products: DataFrame, k: int, settings: Settings = DEFAULTS
) -> tuple[DataFrame, SegmentModel]:
    """Cluster all usable products together into ``k`` clusters.

    Returns the products with their ``cluster`` and ``squared_distance`` to its centroid, and the
    fitted model.
    """
    dimensions = len(settings.features)
    pooled = with_segment_group(
        filter_usable_products(products, settings), separate_excise=False
    )
    scaler = Scaler.fit(
        pooled, SEGMENT_GROUP_KEYS, replace(settings, separate_excise=False)
    ).materialized()
    labelled = cluster_points(scaler.transform(pooled), SEGMENT_GROUP_KEYS, k, settings)
    centroids = compute_centroids(labelled, SEGMENT_GROUP_KEYS, dimensions).select(
        *SEGMENT_GROUP_KEYS, "cluster", "centre"
    )
    with_distances = with_distance_to_assigned_centroid(
        labelled, centroids, SEGMENT_GROUP_KEYS, dimensions
    )
    return with_distances.drop("point"), SegmentModel(scaler, centroids)


def evaluate_restart_stability(
    products: DataFrame, k: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each restart's inertia, centroids and adjusted Rand index against the best restart."""
    scaled = with_segment_group(
        scale(products, settings=settings), separate_excise=False
    )
    with PointBlocks(scaled, SEGMENT_GROUP_KEYS, settings.seed) as blocks:
        runs = kmeans.compare_restarts(
            kmeans.fit(blocks, kmeans.single_k_expr(k), settings)
        )
    return runs.selectExpr(
        "restart", "inertia", "adjusted_rand", "is_best", "to_json(centres) AS centres"
    )


def compare_log_transform(
    products: DataFrame, k: int = 2, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster products with and without the log transform, numbering clusters by descending size.

    A ``cluster_plain`` with very few products indicates that raw features only isolate outliers.
    """
    usable = filter_usable_products(products, replace(settings, log_transform=True))

    def scale_features(feature_space: str) -> DataFrame:
        scaler = Scaler.fit(
            usable, settings=replace(settings, log_transform=feature_space == "log")
        )
        points = scaler.transform(usable).select("product_code", "point")
        return points.withColumn("segment_group", F.lit(feature_space))

    combined_points = runtime.materialize(
        scale_features("log").union(scale_features("plain"))
    )
    labelled = cluster_points(combined_points, SEGMENT_GROUP_KEYS, k, settings)
    size_ranks = labelled.groupBy(*SEGMENT_GROUP_KEYS, "cluster").agg(
        *named_exprs(
            number="""row_number() OVER (PARTITION BY segment_group
                                         ORDER BY count(*) DESC, min(product_code)) - 1"""
        )
    )
    return (
        labelled.join(F.broadcast(size_ranks), [*SEGMENT_GROUP_KEYS, "cluster"])
        .groupBy("product_code")
        .agg(
            *named_exprs(
                cluster_log="max(number) FILTER (WHERE segment_group = 'log')",
                cluster_plain="max(number) FILTER (WHERE segment_group = 'plain')",
            )
        )
    )


def cluster_by_seasonality(
    lines: DataFrame, k: int = 6, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Cluster products by seasonal profile: each month's share of annual units.

    Returns the products with ``peak_month`` and ``cluster``, and each cluster's mean profile.
    """
    monthly_units = (
        lines.filter(in_year_expr(settings.year))
        .withColumn("month", F.month("transaction_datetime"))
        .groupBy("product_code")
        .agg(
            *named_exprs(
                total_quantity_sold="sum(quantity)",
                units=array_expr(
                    f"sum(if(month = {n + 1}, quantity, 0))"
                    for n in range(_MONTHS_PER_YEAR)
                ),
            )
        )
        .filter("total_quantity_sold > 0")
    )
    seasonal_profiles = with_expr_columns(
        with_segment_group(monthly_units, separate_excise=False),
        peak_month="INT(array_position(units, array_max(units)))",
        point=map_coordinates_expr(
            "units[{i}] / total_quantity_sold", _MONTHS_PER_YEAR
        ),
    )
    seasonal_profiles = runtime.materialize(seasonal_profiles.drop("units"))
    labelled = cluster_points(seasonal_profiles, SEGMENT_GROUP_KEYS, k, settings)
    mean_profiles = (
        compute_centroids(labelled, SEGMENT_GROUP_KEYS, _MONTHS_PER_YEAR)
        .selectExpr("cluster", "n_products", "posexplode(centre) AS (position, share)")
        .selectExpr("cluster", "n_products", "position + 1 AS month", "share")
    )
    products = labelled.select(
        "product_code", "total_quantity_sold", "peak_month", "cluster"
    )
    return products, mean_profiles
