"""Queries over ``receipt_logs`` (the log folder as a table) and its updates in ``log_uploads``."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import log_audit, parsing, profiling
from shelfspark.plans import stages
from shelfspark.plans.incremental import FeatureStore, ItemStore
from shelfspark.settings import DEFAULTS
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.live_tables import LiveFolder
from shelfspark.sources.tables import read_table


def parse_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the logs into one raw row per line item, and write the rows as CSV."""
    files = read_table(spark, data_dir, "receipt_logs")
    return stages.parse(files, OutputFolder(spark, output_dir))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's station, encoding and parse counts, to find ignored files and empty logs."""
    return log_audit.file_inventory(read_table(spark, data_dir, "receipt_logs"))


def classify_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a searchable table of all log lines with their line number, class and receipt."""
    return log_audit.classify_lines(read_table(spark, data_dir, "receipt_logs"))


def skipped_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and promotion lines that the parser skips, with the reason for each."""
    return log_audit.skipped_lines(read_table(spark, data_dir, "receipt_logs"))


def preview_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five parsed items, ordered by file and line number."""
    return log_audit.get_first_items(read_table(spark, data_dir, "receipt_logs"))


def dataset_overview(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Count the lines, files, receipts, products and days in the logs, before and after cleaning."""
    items = parsing.parse_items(read_table(spark, data_dir, "receipt_logs"))
    return profiling.summarise_stages(items, year)


def reconcile_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each receipt's parsed and printed totals, to verify that parsing missed nothing."""
    return log_audit.reconcile_totals(read_table(spark, data_dir, "receipt_logs"))


def missing_daily_logs(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.year
) -> DataFrame:
    """Find gaps in each station's daily logs, which distort active days and monthly variation."""
    return log_audit.missing_days(read_table(spark, data_dir, "receipt_logs"), year)


def receipts_in_several_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that are double-counted because their log was copied under another name."""
    items = parsing.parse_items(read_table(spark, data_dir, "receipt_logs"))
    return log_audit.copied_receipts(items)


def upsert_log_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late, corrected and deleted logs into the initial load and return the stored items."""
    return _load_and_merge(ItemStore(LiveFolder(spark, output_dir)), data_dir)


def refresh_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored product features from the uploads, without rereading unchanged logs."""
    return _load_and_merge(FeatureStore(LiveFolder(spark, output_dir)), data_dir)


def _load_and_merge(store: ItemStore | FeatureStore, data_dir: str) -> DataFrame:
    spark = store.folder.spark
    if store.folder.is_new:
        store.load(read_table(spark, data_dir, "receipt_logs"))
    store.merge(read_table(spark, data_dir, "log_uploads"))
    return store.read()
