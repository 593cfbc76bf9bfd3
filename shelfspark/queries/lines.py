"""Data quality, profiling and product feature queries over ``pos_lines``, the clean line items."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import cleaning, features, profiling
from shelfspark.plans import stages
from shelfspark.settings import DEFAULTS
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table


def check_clean_lines(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Validate the stored lines against each cleaning rule before features are built from them."""
    return cleaning.check_clean_lines(read_table(spark, data_dir, "pos_lines"), year)


def describe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, most frequent values and exact summary statistics for every column."""
    return profiling.describe(read_table(spark, data_dir, "pos_lines"))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and product counts by station and month, with rollups."""
    return profiling.estimate_overview(read_table(spark, data_dir, "pos_lines"))


def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric and timestamp columns in a single pass."""
    return profiling.estimate_quartiles(read_table(spark, data_dir, "pos_lines"))


def product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sales, discount and seasonality features per product, and write them as CSV."""
    lines = read_table(spark, data_dir, "pos_lines")
    return stages.build_features(lines, OutputFolder(spark, output_dir))


def aggregate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base totals per product, with the line and discount counts the feature table omits."""
    return features.aggregate_products(read_table(spark, data_dir, "pos_lines"))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's active days, monthly variation, recency and weekend ratio."""
    return features.compute_temporal_features(read_table(spark, data_dir, "pos_lines"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants of product codes with multiple names, flagging the most frequent."""
    return features.name_variants(read_table(spark, data_dir, "pos_lines"))


def month_end_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight clustering features as of each month end."""
    return features.month_end_features(read_table(spark, data_dir, "pos_lines"))
