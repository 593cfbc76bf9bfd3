"""A fitted segmentation model that can be stored, applied to new products and refitted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators.centroids import (
    compute_centroids,
    with_distance_to_assigned_centroid,
    with_nearest_centroid,
)
from shelfspark.operators.scaling import (
    SEGMENT_GROUP_KEYS,
    Scaler,
    collect_features_expr,
    is_usable,
    unpivot_features_expr,
    filter_usable_products,
    with_segment_group,
)
from shelfspark.settings import DEFAULTS, Settings

MODEL_TABLES = ("scaling_statistics", "centres")


@dataclass(frozen=True)
class SegmentModel:
    """Scaling statistics and cluster centroids per segment group.

    Attributes:
        scaler: Standardises a product's features into a point.
        centres: One row per centroid, with the scaler's keys, ``cluster`` and ``centre``.
    """

    scaler: Scaler
    centres: DataFrame

    @classmethod
    def from_labels(
        cls, clustered: DataFrame, settings: Settings = DEFAULTS
    ) -> "SegmentModel":
        """Rebuild a model from stored labels, using each cluster's mean point as its centroid."""
        usable = filter_usable_products(clustered, settings)
        scaler = Scaler.fit(usable, SEGMENT_GROUP_KEYS, settings)
        centres = compute_centroids(
            scaler.transform(usable), scaler.keys, len(settings.features)
        )
        return cls(scaler, centres.select("segment_group", "cluster", "centre"))

    @classmethod
    def from_tables(
        cls,
        scaling_statistics: DataFrame,
        centres: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> "SegmentModel":
        """Load a model from ``as_tables`` output."""
        centre_vectors = centres.groupBy("segment_group", "cluster").agg(
            *named_exprs(centre=collect_features_expr("centre_scaled", settings))
        )
        return cls(
            Scaler.from_table(scaling_statistics, SEGMENT_GROUP_KEYS, settings),
            centre_vectors,
        )

    def as_tables(self) -> dict[str, DataFrame]:
        """Return the model as two flat tables with a row per feature, keyed by table name."""
        unpivot_expr = unpivot_features_expr(
            self.scaler.settings, centre_scaled="centre[{i}]"
        )
        centres = self.centres.selectExpr(*self.scaler.keys, "cluster", unpivot_expr)
        return dict(zip(MODEL_TABLES, (self.scaler.as_table(), centres), strict=True))

    def materialized(self) -> "SegmentModel":
        """Return a copy with the scaler and centroids materialized for reuse."""
        scaler, centres = runtime.run_concurrently(
            self.centres.sparkSession,
            self.scaler.materialized,
            lambda: runtime.materialize(self.centres),
        )
        return SegmentModel(scaler, centres)

    def locate(self, products: DataFrame) -> DataFrame:
        """Add ``segment_group`` and ``point``, which is null where the model does not apply."""
        settings = self.scaler.settings
        scaled = self.scaler.transform(
            with_segment_group(products, settings.separate_excise)
        )
        return scaled.withColumn("point", F.when(is_usable(settings), F.col("point")))

    def label(self, scaled: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and its centroid ``distance`` to the output of ``locate``."""
        return with_nearest_centroid(scaled, self.centres, self.scaler.keys)

    def measure(self, labelled: DataFrame) -> DataFrame:
        """Compute the ``distance`` from each point to the centroid of its assigned cluster."""
        n_features = len(self.scaler.settings.features)
        distances = with_distance_to_assigned_centroid(
            labelled, self.centres, self.scaler.keys, n_features
        )
        return with_expr_columns(distances, distance="sqrt(squared_distance)").drop(
            "squared_distance"
        )

    def assign(self, products: DataFrame) -> DataFrame:
        """Add ``segment_group``, ``cluster`` and ``distance`` without shuffling ``products``.

        The last two are null for unusable products and for groups missing from the model.
        """
        return self.label(self.locate(products)).drop("point")


def with_stored_cluster(
    df: DataFrame, clustered: DataFrame, output_col: str = "cluster"
) -> DataFrame:
    """Left join the stored cluster (null if unmatched) to ``df``, which has one row per product."""
    stored_clusters = clustered.select(
        "product_code", F.col("cluster").alias(output_col)
    )
    return df.join(stored_clusters, "product_code", "left")


def find_misassigned_products(
    clustered: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products that are closer to another cluster's centroid than to their assigned one."""
    model = SegmentModel.from_labels(clustered, settings).materialized()
    current_assignments = model.measure(model.locate(clustered)).withColumnsRenamed(
        {"cluster": "own_cluster", "distance": "own_distance"}
    )
    return (
        model.label(current_assignments)
        .filter("cluster != own_cluster AND distance < own_distance")
        .selectExpr(
            "product_code",
            "product_name",
            "segment_group",
            "own_cluster AS cluster",
            "own_distance AS distance",
            "cluster AS nearest_cluster",
            "distance AS nearest_distance",
        )
    )


def compute_segment_migration(clustered: DataFrame, assigned: DataFrame) -> DataFrame:
    """Aggregate product counts and revenue by transition from stored to newly assigned cluster."""
    before = clustered.selectExpr(
        "product_code", "cluster AS from_cluster", "total_revenue AS was"
    )
    after = assigned.selectExpr(
        "product_code", "cluster AS to_cluster", "total_revenue AS now"
    )
    return (
        before.join(after, "product_code", "full")
        .filter("from_cluster IS NOT NULL OR to_cluster IS NOT NULL")
        .groupBy("from_cluster", "to_cluster")
        .agg(
            *named_exprs(
                movement="""CASE WHEN from_cluster IS NULL THEN 'new'
                                 WHEN to_cluster IS NULL THEN 'gone'
                                 WHEN from_cluster = to_cluster THEN 'stayed'
                                 ELSE 'moved' END""",
                n_products="count(*)",
                revenue_before="coalesce(sum(was), 0)",
                revenue_now="coalesce(sum(now), 0)",
            )
        )
    )
