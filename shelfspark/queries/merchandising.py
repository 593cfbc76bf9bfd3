"""Queries over ``pos_lines`` and ``prior_segments`` for stock, shelf and bundle recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import baskets, bundles, demand, prices
from shelfspark.plans import recommendations, stages
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table


def _read_lines_and_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pos_lines"), read_table(
        spark, data_dir, "prior_segments"
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's monthly revenue for each stored segment."""
    return demand.monthly_revenue(*_read_lines_and_segments(spark, data_dir))


def delisting_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the slowest-moving segments that have stopped selling."""
    return demand.delisting_shortlist(*_read_lines_and_segments(spark, data_dir))


def daily_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily demand and its variability, to set reorder points by segment."""
    return demand.daily_demand(*_read_lines_and_segments(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point from ``lead_times`` and its segment."""
    lead_times = read_table(spark, data_dir, "lead_times")
    return demand.reorder_points(*_read_lines_and_segments(spark, data_dir), lead_times)


def shelf_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of constant shelf price, with the sales velocity in each."""
    return prices.build_price_history(*_read_lines_and_segments(spark, data_dir))


def store_action_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each product's stock, shelf, promotion, bundling and delisting actions."""
    lead_times = read_table(spark, data_dir, "lead_times")
    output = OutputFolder(spark, output_dir)
    return recommendations.write_action_plan(
        *_read_lines_and_segments(spark, data_dir), lead_times, output
    )


def profile_exported_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULTS.year,
) -> DataFrame:
    """Export the cleaned ``raw_lines`` as plain CSV and profile the stored clusters' sales from it."""
    output = OutputFolder(spark, output_dir)
    stages.clean(read_table(spark, data_dir, "raw_lines"), output, Settings(year=year))
    prior_segments = read_table(spark, data_dir, "prior_segments")
    profiles = recommendations.profile_sales(
        output.path(stages.CLEAN_LINES), prior_segments, output
    )
    return profiles.withColumn(
        "total_revenue", profiles["total_revenue"].cast("double")
    )


def promotion_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily units on discounted and regular days, to target promotions."""
    return demand.promotion_response(*_read_lines_and_segments(spark, data_dir))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's gap-filled monthly sales with a seasonal index."""
    return demand.seasonality(read_table(spark, data_dir, "pos_lines"))


def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three fast-moving products most often bought with each premium product."""
    return bundles.find_bundle_candidates(*_read_lines_and_segments(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that appear in at least ten receipts."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "pos_lines"))
