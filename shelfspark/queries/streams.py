"""Queries that run a streaming job over all available files of a table and return its result.

Subsequent calls with the same ``output_dir`` process only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.tables import read_table, stream_table
from shelfspark.streaming import line_jobs, log_jobs


def stream_parse_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``receipt_logs`` into line items, appending each log exactly once."""
    job = log_jobs.ParseLogs(spark, output_dir)
    return job.drain(stream_table(spark, data_dir, "receipt_logs")).result()


def stream_log_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each path in ``log_uploads``, with item count and revenue."""
    job = log_jobs.FollowUploads(spark, output_dir)
    return job.drain(stream_table(spark, data_dir, "log_uploads")).result()


def stream_logs_to_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest all of ``receipt_logs`` and return the published clustered products."""
    job = log_jobs.SegmentLogs(spark, output_dir, settings)
    return job.drain(stream_table(spark, data_dir, "receipt_logs")).result()


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULTS.year,
) -> DataFrame:
    """Clean ``raw_lines`` and deduplicate across micro-batches."""
    job = line_jobs.CleanLines(spark, output_dir, Settings(year=year))
    return job.drain(stream_table(spark, data_dir, "raw_lines")).result()


def stream_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product table incrementally from micro-batches of ``pos_lines``."""
    job = line_jobs.ProductFeatures(spark, output_dir)
    return job.drain(stream_table(spark, data_dir, "pos_lines")).result()


def stream_daily_segment_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ``pos_lines`` into daily sales per station and stored segment."""
    prior_df = read_table(spark, data_dir, "prior_segments")
    job = line_jobs.DailySegmentSales(spark, prior_df, output_dir)
    return job.drain(stream_table(spark, data_dir, "pos_lines")).result()


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign products to the nearest stored segment by ``pos_lines`` sales and flag changes."""
    prior_df = read_table(spark, data_dir, "prior_segments")
    job = line_jobs.AssignSegments(spark, prior_df, output_dir)
    return job.drain(stream_table(spark, data_dir, "pos_lines")).result()
