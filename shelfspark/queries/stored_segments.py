"""Queries that describe, score and apply ``prior_segments``, last year's stored segmentation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfspark.operators import centroids, profiles, scaling, silhouette, warm_start
from shelfspark.operators.projection import PrincipalComponents
from shelfspark.operators.scaling import SEGMENT_GROUP_KEYS
from shelfspark.operators.segment_model import (
    SegmentModel,
    compute_segment_migration,
    find_misassigned_products,
    with_stored_cluster,
)
from shelfspark.plans import stages
from shelfspark.plans.scoring import load_model
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table

# Key columns of each chart table returned by report_tables.
CHART_KEYS = {
    "top_by_quantity": ("rank",),
    "top_by_revenue": ("rank",),
    "log_histograms": ("feature", "bin"),
    "feature_box_stats": ("feature",),
    "feature_correlation": ("feature_a", "feature_b"),
    "pca_projection": ("product_code",),
    "cluster_sizes": ("cluster",),
}


def _read_prior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_segments")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each cluster."""
    return profiles.cluster_sizes(_read_prior_segments(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, average sales metrics and revenue share."""
    return profiles.build_cluster_profiles(_read_prior_segments(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cluster as staples, premium or long tail, with a recommended action."""
    return profiles.name_segments(_read_prior_segments(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each cluster by the divisions and categories in ``monthly_reports``."""
    reports_df = read_table(spark, data_dir, "monthly_reports")
    return profiles.compute_category_mix(
        _read_prior_segments(spark, data_dir), reports_df
    )


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's centroid in scaled space and in original units."""
    return centroids.build_centroid_table(_read_prior_segments(spark, data_dir))


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's inertia, the sum of squared distances to its centroid."""
    return centroids.build_inertia_table(_read_prior_segments(spark, data_dir))


def segment_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products in each cluster that are closest to its centroid."""
    return centroids.find_exemplars(_read_prior_segments(spark, data_dir))


def misplaced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are closer to another cluster's centroid than to their own, for review."""
    return find_misassigned_products(_read_prior_segments(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette score per cluster and segment group."""
    scaled_df = scaling.scale(_read_prior_segments(spark, data_dir), SEGMENT_GROUP_KEYS)
    return silhouette.exact_silhouettes(scaled_df, SEGMENT_GROUP_KEYS)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score per cluster and group in linear time, for large datasets."""
    scaled_df = scaling.scale(_read_prior_segments(spark, data_dir), SEGMENT_GROUP_KEYS)
    return silhouette.estimated_silhouettes(
        scaled_df, SEGMENT_GROUP_KEYS, DEFAULTS.seed
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project products onto the first two principal components for the segment scatter plot."""
    scaled_df = scaling.scale(_read_prior_segments(spark, data_dir))
    return PrincipalComponents.fit(scaled_df).project(scaled_df)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio and loadings of the first two principal components."""
    return PrincipalComponents.fit(
        scaling.scale(_read_prior_segments(spark, data_dir))
    ).as_table(spark)


def report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all chart tables and return their numeric values as one long-format DataFrame."""
    output = OutputFolder(spark, output_dir)
    stages.report(_read_prior_segments(spark, data_dir), output, settings)
    folder = output.subfolder(stages.CHARTS)
    return reduce(
        DataFrame.union,
        (_unpivot_chart_table(chart, folder.read(chart)) for chart in CHART_KEYS),
    )


def _unpivot_chart_table(chart: str, table: DataFrame) -> DataFrame:
    key_cols = CHART_KEYS[chart]
    numeric_cols = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    measure_cols = [
        F.col(name).cast("double") for name in numeric_cols if name not in key_cols
    ]
    wide_df = table.select(
        F.lit(chart).alias("chart"),
        F.concat_ws("|", *key_cols).alias("item"),
        *measure_cols
    )
    return wide_df.unpivot(["chart", "item"], None, "measure", "value")


def assign_to_stored_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the segments as a model and score ``product_stats`` against it without refitting."""
    prior_df = _read_prior_segments(spark, data_dir)
    output = OutputFolder(spark, output_dir, "parquet")
    output.write_all(SegmentModel.from_labels(prior_df, settings).as_tables())
    model = load_model(output, settings)

    usable_df = scaling.filter_usable_products(
        read_table(spark, data_dir, "product_stats"), settings
    )
    return with_stored_cluster(
        model.assign(usable_df), prior_df, "prior_cluster"
    ).selectExpr(
        "product_code",
        "segment_group",
        "cluster",
        "distance",
        "prior_cluster IS NULL AS is_new",
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year segment migration of products and revenue, including new products."""
    prior_df = _read_prior_segments(spark, data_dir)
    products_df = read_table(spark, data_dir, "product_stats")
    return compute_segment_migration(
        prior_df, SegmentModel.from_labels(prior_df).assign(products_df)
    )


def warm_start_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit on ``product_stats`` from last year's centroids and write the model and progress."""
    model = SegmentModel.from_labels(_read_prior_segments(spark, data_dir), settings)
    refit_result = warm_start.refit(model, read_table(spark, data_dir, "product_stats"))
    OutputFolder(spark, output_dir).write_all(
        {**refit_result.model.as_tables(), "refit_progress": refit_result.progress}
    )
    return refit_result.products.select(
        "product_code", "segment_group", "start_cluster", "cluster", "distance"
    )
