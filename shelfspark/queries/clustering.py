"""Queries that fit new segments from a product table, line items or raw logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.operators import features, fixed_k, segmentation
from shelfspark.plans import stages
from shelfspark.plans.full_run import PipelineRun
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table, get_table_path


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_stats")


def logs_to_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the pipeline on ``receipt_logs``, write all tables and return the clustered products."""
    run = PipelineRun(
        get_table_path(data_dir, "receipt_logs"),
        OutputFolder(spark, output_dir),
        settings,
    )
    run.start()
    return run.clustered_products()


def logs_to_segment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise each cluster from ``receipt_logs``, both pooled and with excise goods separated."""
    output = OutputFolder(spark, output_dir)
    PipelineRun(get_table_path(data_dir, "receipt_logs"), output, settings).start(
        stop_after="features"
    )
    products = output.read(stages.PRODUCTS)
    pooled, separate = runtime.run_concurrently(
        spark,
        lambda: stages.cluster(
            products, output, replace(settings, separate_excise=False)
        ),
        lambda: segmentation.segment(products, replace(settings, separate_excise=True)),
    )
    return segmentation.summarise(pooled).union(segmentation.summarise(separate))


def segment_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each usable product's cluster, with general and excise goods clustered separately."""
    result = stages.cluster(
        _read_products(spark, data_dir), OutputFolder(spark, output_dir), settings
    )
    return result.products.select("product_code", "segment_group", "cluster")


def cluster_all_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster all usable products together and return their assignments with the selected k."""
    pooled_settings = replace(settings, separate_excise=False)
    result = stages.cluster(
        _read_products(spark, data_dir),
        OutputFolder(spark, output_dir),
        pooled_settings,
    )
    optimal_k = result.scores.filter("is_best").select("k").scalar()
    return result.products.select(
        "product_code", "cluster", optimal_k.alias("optimal_k")
    )


def evaluate_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the elbow and silhouette curves over all products, flagging the best k."""
    scores = segmentation.compute_k_scores(
        _read_products(spark, data_dir), replace(settings, separate_excise=False)
    )
    curve = segmentation.require_valid_k(scores, settings).drop("segment_group")
    OutputFolder(spark, output_dir).write(stages.K_SCORES, curve)
    return curve.drop("silhouette_method")


def evaluate_k_by_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return separate elbow and silhouette curves for general and excise goods."""
    scores = segmentation.compute_k_scores(
        _read_products(spark, data_dir), replace(settings, separate_excise=True)
    )
    OutputFolder(spark, output_dir).write(stages.K_SCORES, scores)
    return scores.drop("silhouette_method")


def fit_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    k: int = 5,
) -> DataFrame:
    """Cluster the usable products with a fixed k, and write the centroids and scaling statistics."""
    clustered, model = fixed_k.fit_product_clusters(
        _read_products(spark, data_dir), k, settings
    )
    OutputFolder(spark, output_dir).write_all(model.as_tables())
    return clustered.select("product_code", "cluster", "squared_distance")


def restart_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Measure agreement between K-Means restarts, to check whether the segments are stable."""
    return fixed_k.evaluate_restart_stability(
        _read_products(spark, data_dir), k, settings
    )


def log_transform_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 2
) -> DataFrame:
    """Return each product's cluster with and without the log transform."""
    return fixed_k.compare_log_transform(_read_products(spark, data_dir), k, settings)


def segments_per_station(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment products per station in ``pos_lines``, fitting all stations in the same passes."""
    lines = read_table(spark, data_dir, "pos_lines").filter(
        F.col("station").isNotNull()
    )
    products = runtime.materialize(features.clustering_features(lines, by=["station"]))
    result = stages.cluster(
        products, OutputFolder(spark, output_dir), settings, ("station",)
    )
    return result.products.select(
        "station",
        "product_code",
        "segment_group",
        "total_quantity_sold",
        "total_revenue",
        "cluster",
    )


def seasonal_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    k: int = 6,
) -> DataFrame:
    """Cluster the products in ``pos_lines`` by seasonality and write the mean seasonal profiles."""
    lines = read_table(spark, data_dir, "pos_lines")
    products, mean_shapes = fixed_k.cluster_by_seasonality(lines, k, settings)
    OutputFolder(spark, output_dir).write("mean_shapes", mean_shapes)
    return products
