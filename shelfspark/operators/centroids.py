"""Compute centroids, inertia and exemplars for clustered points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfspark.functions import vectors
from shelfspark.functions.formulas import (
    with_expr_columns,
    collect_clusters_expr,
    named_exprs,
)
from shelfspark.operators.lookups import with_group_summary
from shelfspark.operators.scaling import (
    SEGMENT_GROUP_KEYS,
    scale,
    unpivot_features_expr,
)
from shelfspark.settings import DEFAULTS, Settings

_CENTROIDS_EXPR = collect_clusters_expr("struct(cluster, centre)")


def compute_centroids(
    labelled: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Compute ``n_products``, the centroid (``centre``) and ``inertia`` per ``keys`` and ``cluster``."""
    variance = vectors.sum_coordinates_expr("var_pop(get(point, {i}))", dimensions)
    return labelled.groupBy(*keys, "cluster").agg(
        *named_exprs(
            n_products="count(*)",
            centre=vectors.map_coordinates_expr("avg(get(point, {i}))", dimensions),
            inertia=f"count(*) * {variance}",
        )
    )


def with_nearest_centroid(
    points: DataFrame, centroids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign each point to the nearest centroid in its group, adding ``cluster`` and ``distance``.

    Ties go to the lowest cluster ID. Both columns are null if the point is null or its group has
    no centroids.
    """
    candidates = centroids.groupBy(*keys).agg(*named_exprs(centres=_CENTROIDS_EXPR))
    nearest = vectors.nearest_centroid_expr("point", "centres")
    joined = with_expr_columns(
        with_group_summary(points, candidates, keys),
        nearest=f"nvl2(point, {nearest}, NULL)",
    )
    labelled = with_expr_columns(
        joined, cluster="nearest.cluster", distance="sqrt(nearest.squared_distance)"
    )
    return labelled.drop("centres", "nearest")


def with_distance_to_assigned_centroid(
    labelled: DataFrame, centroids: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Add each point's ``squared_distance`` to the centroid of its assigned cluster."""
    centroid_maps = centroids.groupBy(*keys).agg(
        *named_exprs(centres=f"map_from_entries({_CENTROIDS_EXPR})")
    )
    joined = with_expr_columns(
        with_group_summary(labelled, centroid_maps, keys), centre="centres[cluster]"
    )
    squared_distance = vectors.squared_distance("point", "centre", dimensions)
    return with_expr_columns(joined, squared_distance=squared_distance).drop(
        "centres", "centre"
    )


def build_centroid_table(
    clustered: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored cluster's centroid per feature, as a z-score and in the original units."""
    unscaled_mean_template = (
        "expm1(avg(log1p({name})))" if settings.log_transform else "avg({name})"
    )
    unpivot_expr = unpivot_features_expr(
        settings,
        n_products="n_products",
        centre_scaled="centre[{i}]",
        centre_original="typical[{i}]",
    )
    return (
        scale(clustered, SEGMENT_GROUP_KEYS, settings)
        .groupBy(*SEGMENT_GROUP_KEYS, "cluster")
        .agg(
            *named_exprs(
                n_products="count(*)",
                centre=vectors.map_coordinates_expr(
                    "avg(get(point, {i}))", len(settings.features)
                ),
                typical=vectors.array_expr(
                    unscaled_mean_template.format(name=name)
                    for name in settings.features
                ),
            )
        )
        .selectExpr(*SEGMENT_GROUP_KEYS, "cluster", unpivot_expr)
    )


def build_inertia_table(
    clustered: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored cluster's inertia (within-cluster sum of squares) and its group's total."""
    scaled = scale(clustered, SEGMENT_GROUP_KEYS, settings)
    return compute_centroids(
        scaled, SEGMENT_GROUP_KEYS, len(settings.features)
    ).selectExpr(
        *SEGMENT_GROUP_KEYS,
        "cluster",
        "n_products",
        "inertia",
        "sum(inertia) OVER (PARTITION BY segment_group) AS group_inertia",
    )


def find_exemplars(
    clustered: DataFrame, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``count`` products nearest to the centroid of each stored cluster.

    Spark applies the rank limit before the shuffle, so even large clusters shuffle few rows.
    """
    dimensions = len(settings.features)
    scaled = scale(clustered, SEGMENT_GROUP_KEYS, settings)
    centroids = compute_centroids(scaled, SEGMENT_GROUP_KEYS, dimensions)
    ranked = with_expr_columns(
        with_distance_to_assigned_centroid(
            scaled, centroids, SEGMENT_GROUP_KEYS, dimensions
        ),
        distance="sqrt(squared_distance)",
        rank="""row_number() OVER (PARTITION BY segment_group, cluster
                                   ORDER BY round(sqrt(squared_distance), 9), product_code)""",
    )
    return ranked.filter(f"rank <= {count:d}").select(
        *SEGMENT_GROUP_KEYS,
        "cluster",
        "rank",
        "product_code",
        "product_name",
        "distance",
    )
