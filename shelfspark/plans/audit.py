"""Run data quality checks on a log folder before relying on the pipeline's results."""

import logging

from pyspark.sql import DataFrame

from shelfspark.operators import log_audit, parsing
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder

log = logging.getLogger(__name__)


def audit_logs(
    files: DataFrame, output: OutputFolder, settings: Settings = DEFAULTS
) -> list[str]:
    """Write a log folder's file inventory and data quality reports, and return their paths."""
    paths = output.write_all(
        {
            "file_inventory": log_audit.file_inventory(files),
            "skipped_lines": log_audit.skipped_lines(files),
            "unreconciled_receipts": log_audit.reconcile_totals(files).filter(
                "status != 'ok'"
            ),
            "missing_days": log_audit.missing_days(files, settings.year),
            "copied_receipts": log_audit.copied_receipts(parsing.parse_items(files)),
        }
    )
    log.info("Wrote %s", ", ".join(paths))
    return paths
