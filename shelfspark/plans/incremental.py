"""Incrementally update stored items and product features as logs are added, changed or deleted.

An upload holds the full new content of a path, or null if the file was deleted. Only uploaded files
are parsed. Each merge is a single commit, so an interrupted merge is safe to retry. An upload that
is no newer than the one already applied to its path is ignored.
"""

from pyspark.sql import DataFrame

from shelfspark import runtime, schemas
from shelfspark.functions.formulas import named_exprs
from shelfspark.operators import cleaning, features, parsing
from shelfspark.plans import product_state
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.live_tables import LiveFolder, LiveTable

ITEMS = LiveTable("items", schemas.LINES, ("source_file",))
APPLIED_UPLOADS = LiveTable("applied_uploads", schemas.FILE_VERSIONS, ("path",))
FILE_LEDGER = LiveTable(
    "file_ledger",
    schemas.DAILY_PRODUCT_SALES_BY_FILE,
    ("bucket", "source_file"),
    is_sorted=True,
)

# Uploads usually cover only a few days, so bucket logs by the date suffix of their file name.
_LOG_DATE_EXPR = "right(source_file, 12)"

# Aggregate expression that selects the latest upload of a path.
LATEST_UPLOAD_EXPR = "max(struct(uploaded_at, upload_id, content))"


def get_pending_uploads(uploads: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each log's latest upload if newer than ``applied``, breaking ties by highest ID."""
    latest = (
        parsing.filter_log_files(uploads)
        .groupBy("path")
        .agg(*named_exprs(latest=LATEST_UPLOAD_EXPR))
    )
    applied_versions = applied.selectExpr(
        "path", "struct(uploaded_at, upload_id) AS known"
    )
    return (
        latest.select("path", "latest.*")
        .join(applied_versions, "path", "left")
        .filter("known IS NULL OR struct(uploaded_at, upload_id) > known")
        .drop("known")
    )


def _select_source_files(uploads: DataFrame) -> DataFrame:
    return uploads.selectExpr("path AS source_file")


def _require_new_folder(folder: LiveFolder) -> None:
    if not folder.is_new:
        raise FileExistsError(
            f"{folder.root.path} has been loaded before; merge uploads instead."
        )


class ItemStore:
    """An incrementally updated store of the items parsed from a log folder."""

    def __init__(self, folder: LiveFolder) -> None:
        self.folder = folder

    def load(self, files: DataFrame) -> None:
        """Run the initial full load of items from ``files``."""
        _require_new_folder(self.folder)
        with self.folder.commit():
            self.folder.replace(ITEMS, parsing.parse_items(files))

    def merge(self, uploads: DataFrame) -> None:
        """Insert, replace or delete the items of each uploaded log."""
        folder = self.folder
        pending = runtime.materialize(
            get_pending_uploads(uploads, folder.read(APPLIED_UPLOADS))
        )
        with folder.commit():
            runtime.run_concurrently(
                folder.spark,
                lambda: folder.upsert(
                    ITEMS, parsing.parse_items(pending), _select_source_files(pending)
                ),
                lambda: folder.upsert(APPLIED_UPLOADS, pending),
            )

    def read(self) -> DataFrame:
        """Read the stored items, equivalent to a full reparse of the current log folder."""
        return self.folder.read(ITEMS)


class FeatureStore:
    """An incrementally updated store of the product features of a log folder.

    Each log's contribution is stored as ledger entries. Duplicates and receipts never span logs, so
    subtracting a log's old entries and adding its new ones is equivalent to a full rebuild.
    """

    def __init__(self, folder: LiveFolder, settings: Settings = DEFAULTS) -> None:
        self.folder = folder
        self.settings = settings

    def _contributions(self, files: DataFrame) -> DataFrame:
        lines = cleaning.clean_lines(parsing.parse_items(files), self.settings.year)
        file_keys = ["source_file"]
        sales = features.consolidate_ledger(
            features.lines_to_ledger_entries(lines, file_keys), file_keys
        )
        receipts = features.receipt_counts_to_ledger_entries(
            features.count_receipts(lines, file_keys), file_keys
        )
        return product_state.with_bucket(sales.unionByName(receipts), _LOG_DATE_EXPR)

    def _post(self, entries: DataFrame) -> None:
        flagged_entries = product_state.mark_ended_days(self.folder, entries)
        product_state.update_products(self.folder, flagged_entries)

    def load(self, files: DataFrame) -> None:
        """Run the initial full load of product features from ``files``."""
        _require_new_folder(self.folder)
        with self.folder.commit():
            self.folder.replace(FILE_LEDGER, self._contributions(files))
            self._post(self.folder.read(FILE_LEDGER))

    def merge(self, uploads: DataFrame) -> None:
        """Retract each uploaded log's previous ledger entries and apply its new ones."""
        folder = self.folder
        pending = runtime.materialize(
            get_pending_uploads(uploads, folder.read(APPLIED_UPLOADS))
        )
        (files, predicate), new_entries = runtime.run_concurrently(
            folder.spark,
            lambda: product_state.materialize_bucketed(
                _select_source_files(pending), _LOG_DATE_EXPR
            ),
            lambda: runtime.materialize(self._contributions(pending)),
        )
        old_entries = folder.read(FILE_LEDGER, predicate).join(
            files, "source_file", "left_semi"
        )
        with folder.commit():
            runtime.run_concurrently(
                folder.spark,
                lambda: self._post(
                    new_entries.unionByName(features.negate_ledger(old_entries))
                ),
                lambda: folder.upsert(FILE_LEDGER, new_entries, files),
                lambda: folder.upsert(APPLIED_UPLOADS, pending),
            )

    def read(self) -> DataFrame:
        """Read the product table, equivalent to a full rebuild from the current log folder."""
        return product_state.read_stored_products(self.folder)
