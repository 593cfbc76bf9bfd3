"""Queries that clean and audit ``raw_lines``, a table of line items with only string columns."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark import runtime
from shelfspark.operators import cleaning, features
from shelfspark.plans import stages
from shelfspark.schemas import PROVENANCE_COLUMNS
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import read_table


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULTS.year,
) -> DataFrame:
    """Return the deduplicated, valid lines for ``year`` and write them with the cleaning report."""
    raw = read_table(spark, data_dir, "raw_lines")
    return stages.clean(raw, OutputFolder(spark, output_dir), Settings(year=year))


def cleaning_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Count the input rows, the rows removed by each cleaning rule, and the output rows."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "raw_lines"), year)


def cleaning_report_by_file(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Return the cleaning report per log file, to find faulty tills and files from other years."""
    return cleaning.cleaning_report_by_file(
        read_table(spark, data_dir, "raw_lines"), year
    )


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULTS.year,
) -> DataFrame:
    """Quarantine and return the rejected rows, with their original values and rejection reason."""
    output = OutputFolder(spark, output_dir, "parquet")
    raw = read_table(spark, data_dir, "raw_lines")
    output.write("quarantine", cleaning.rejected_lines(raw, year))
    return output.read("quarantine")


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable values in numeric and timestamp columns, to find what needs fixing."""
    return cleaning.unreadable_values(read_table(spark, data_dir, "raw_lines"))


def top_revenue_from_raw(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Clean the raw lines and return the top 15 products by revenue for ``year``."""
    lines = cleaning.clean_lines(read_table(spark, data_dir, "raw_lines"), year)
    return features.rank_top_products_by_revenue(
        runtime.materialize(lines.drop(*PROVENANCE_COLUMNS))
    )
