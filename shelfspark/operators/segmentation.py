"""Scale product features, select k by silhouette score, and assign clusters."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import (
    with_expr_columns,
    collect_clusters_expr,
    named_exprs,
)
from shelfspark.operators import kmeans, silhouette
from shelfspark.operators.centroids import with_nearest_centroid
from shelfspark.operators.lookups import with_group_summary
from shelfspark.operators.passes import GroupState
from shelfspark.operators.point_blocks import Batch, PointBlocks
from shelfspark.operators.profiles import build_cluster_profiles
from shelfspark.operators.scaling import (
    SEGMENT_GROUP_KEYS,
    EXCISE,
    Scaler,
    is_usable,
    filter_usable_products,
    with_segment_group,
)
from shelfspark.operators.segment_model import SegmentModel
from shelfspark.settings import DEFAULTS, Settings

_K_SELECTION_SCHEMA = "silhouette DOUBLE, is_best BOOLEAN"


@dataclass(frozen=True)
class Segmentation:
    """The result of ``segment``.

    Attributes:
        products: The usable products with ``cluster`` and ``segment_group``.
        set_aside: Products excluded for unusable features or a null in a ``within`` column.
        scores: The scores per group and k, in the format of ``compute_k_scores``.
        model: The scaling statistics and the centres for the selected k.
        within: The columns whose values were segmented independently.
    """

    products: DataFrame
    set_aside: DataFrame
    scores: DataFrame
    model: SegmentModel
    within: tuple[str, ...]

    def profiles(self) -> DataFrame:
        """Return the size, feature averages and revenue share of each cluster."""
        return build_cluster_profiles(self.products, self.within)


def sweep_k(
    scaled: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``inertia``, ``silhouette``, ``is_best`` and ``centres`` per ``keys`` group and k.

    Each group has a row for every k below its product count and no greater than its number of
    distinct points. Inertia never increases with k. The best k has the highest silhouette score,
    with ties going to the smaller k. ``silhouette_method`` records how the score was computed.
    """
    many_groups = list(keys) != list(SEGMENT_GROUP_KEYS)
    with PointBlocks(scaled, keys, settings.seed, many_groups=many_groups) as blocks:
        states = kmeans.fit(blocks, kmeans.k_range_expr(settings), settings)
        states.change(kmeans.winners)
        if settings.silhouette_method == "cells":
            silhouette.approximate_silhouettes(states)
            scores = states.results(
                _report_k_scores, f"{kmeans.BEST_RUNS_SCHEMA}, {_K_SELECTION_SCHEMA}"
            )
        else:
            scores = _score_exact_silhouettes(
                scaled, states.results(kmeans.report, kmeans.BEST_RUNS_SCHEMA), keys
            )
    method = F.lit(settings.silhouette_method).alias("silhouette_method")
    return scores.select(
        *keys, "k", "inertia", "silhouette", "is_best", "centres", method
    )


def _report_k_scores(state: GroupState) -> Iterator[Batch]:
    def sum_for_k(values: dict, k: int) -> float:
        return sum(value for (name, _), value in sorted(values.items()) if name == k)

    means = [
        sum_for_k(state.summed, k) / sum_for_k(state.sizes, k)
        for k in state.clusterings
    ]
    scores = np.round(means, 9)
    for index, row in enumerate(kmeans.report(state)):
        yield row | {
            "silhouette": scores[[index]],
            "is_best": np.array([index == scores.argmax()]),
        }


def _score_exact_silhouettes(
    scaled: DataFrame, best_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    clustering_keys = [*keys, "k"]
    k_values = best_runs.groupBy(*keys).agg(*named_exprs(ks="collect_list(k)"))
    points_per_k = with_group_summary(scaled, k_values, keys).selectExpr(
        *keys, "explode(ks) AS k", "point"
    )
    labelled = with_nearest_centroid(
        points_per_k,
        kmeans.explode_centres(best_runs, clustering_keys),
        clustering_keys,
    )
    scores = silhouette.exact_silhouettes(labelled, clustering_keys).groupBy(
        *clustering_keys
    )
    scores = scores.agg(*named_exprs(silhouette="round(max(group_silhouette), 9)"))
    scored = best_runs.join(scores, clustering_keys)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY silhouette DESC, k"
    return runtime.materialize(
        with_expr_columns(scored, is_best=f"row_number() OVER ({window_spec}) = 1")
    )


def _scale_and_sweep(
    products: DataFrame, settings: Settings, within: Sequence[str]
) -> tuple[Scaler, DataFrame, DataFrame]:
    keys = [*within, "segment_group"]
    grouped = with_segment_group(
        filter_usable_products(products, settings), settings.separate_excise
    )
    scaler = Scaler.fit(grouped, keys, settings).materialized()
    scaled = scaler.transform(grouped)
    return scaler, scaled, sweep_k(scaled, keys, settings)


def _serialize_centres(sweep: DataFrame) -> DataFrame:
    return sweep.withColumn("centres", F.to_json("centres"))


def require_valid_k(scores: DataFrame, settings: Settings) -> DataFrame:
    """Return ``scores``, or raise ``ValueError`` if no k could be fitted."""
    if scores.isEmpty():
        raise ValueError(
            f"Not enough distinct products for any k from {settings.k_min} to {settings.k_max}."
        )
    return scores


def compute_k_scores(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the elbow and silhouette curves of each segment group, with the centres as JSON."""
    _, _, sweep = _scale_and_sweep(products, settings, ())
    return _serialize_centres(sweep)


def segment(
    products: DataFrame, settings: Settings = DEFAULTS, within: Sequence[str] = ()
) -> Segmentation:
    """Cluster products, using separate scaling and k for general and excise goods.

    Cluster IDs are consecutive from 0, general goods first. A group with no valid k becomes a
    single cluster. If ``within`` is set, such as ``["station"]``, each of its values is segmented
    independently, sharing the same passes over the data.
    """
    has_group_keys = F.expr(
        " AND ".join(["true", *(f"{name} IS NOT NULL" for name in within)])
    )
    scaler, scaled, sweep = _scale_and_sweep(
        products.filter(has_group_keys), settings, within
    )
    model = SegmentModel(scaler, _number_centres(scaler, sweep, within))
    input_columns = [
        name for name in products.columns if name not in ("cluster", "segment_group")
    ]
    labelled = runtime.materialize(
        model.label(scaled).select(*input_columns, "cluster", "segment_group")
    )
    excluded = products.filter(~(is_usable(settings) & has_group_keys))
    return Segmentation(
        labelled, excluded, _serialize_centres(sweep), model, tuple(within)
    )


def _number_centres(
    scaler: Scaler, sweep: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Number the best-k centres across groups, using the group mean where no k is valid."""
    group_mean = f"array(array_repeat(0D, {len(scaler.settings.features)}))"
    sort_struct = (
        f"(segment_group = '{EXCISE}' AS is_last, position, segment_group, centre)"
    )
    return (
        scaler.statistics.join(sweep.filter("is_best"), list(scaler.keys), "left")
        .selectExpr(
            "*", f"posexplode(coalesce(centres, {group_mean})) AS (position, centre)"
        )
        .groupBy(*within)
        .agg(*named_exprs(clusters=f"sort_array({collect_clusters_expr(sort_struct)})"))
        .selectExpr(*within, "posexplode(clusters) AS (cluster, one)")
        .select(*within, "one.segment_group", "cluster", "one.centre")
    )


def summarise(segmentation: Segmentation) -> DataFrame:
    """Return each cluster's summary metrics and centre, with its group as ``population``."""
    centres = segmentation.model.centres.select(
        "cluster", F.to_json("centre").alias("centre")
    )
    return (
        segmentation.profiles()
        .join(centres, "cluster")
        .selectExpr(
            "segment_group AS population",
            "cluster",
            "n_products",
            "avg_quantity_sold",
            "avg_revenue",
            "avg_price",
            "revenue_share",
            "centre",
        )
    )
