"""Queries that validate, scale and chart ``product_stats``, this year's product table."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark import runtime
from shelfspark.operators import charts, scaling
from shelfspark.operators.scaling import Scaler
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_stats")


def top_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by units sold."""
    return charts.top_by_quantity(_read_products(spark, data_dir))


def top_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue, with units sold and transaction counts."""
    return charts.top_by_revenue(_read_products(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute cumulative product and revenue shares."""
    return charts.revenue_concentration(_read_products(spark, data_dir))


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of units and revenue with 50 log-spaced bins each, to show their skew."""
    return charts.log_histograms(_read_products(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the unscaled clustering features."""
    return charts.compute_correlations(_read_products(spark, data_dir))


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each scaled feature."""
    return charts.compute_box_stats(
        runtime.materialize(scaling.scale(_read_products(spark, data_dir)))
    )


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products outside a scaled feature's IQR bounds, as they can distort the segments."""
    return charts.find_outliers(
        runtime.materialize(scaling.scale(_read_products(spark, data_dir)))
    )


def approx_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for general and excise goods using approximate quartiles."""
    products_df = scaling.with_segment_group(_read_products(spark, data_dir))
    return charts.estimate_box_stats(
        scaling.scale(products_df, scaling.SEGMENT_GROUP_KEYS)
    )


def validate_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each feature's null, NaN, infinite and negative values, which cannot be scaled."""
    return scaling.validate_features(_read_products(spark, data_dir), settings)


def scale_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return z-scores for usable products and write the fitted means and standard deviations."""
    usable_df = scaling.filter_usable_products(
        _read_products(spark, data_dir), settings
    )
    scaler = Scaler.fit(usable_df, settings=settings).materialized()
    OutputFolder(spark, output_dir).write("scaling_statistics", scaler.as_table())
    return scaling.select_z_scores(scaler.transform(usable_df), settings)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and log1p means and standard deviations for all, general and excise products."""
    return scaling.compute_statistics_by_population(_read_products(spark, data_dir))
