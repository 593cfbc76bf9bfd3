"""Streaming jobs that process incoming log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark import runtime, schemas
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators import cleaning, features, parsing, segmentation
from shelfspark.plans import incremental, product_state
from shelfspark.sources.live_tables import LiveFolder, LiveTable
from shelfspark.sources.tables import read_parquet
from shelfspark.streaming.job import (
    IS_NEW_KEY,
    StreamingJob,
    LiveTableJob,
    with_seen_counts,
)

FILE_STATES = LiveTable("file_states", schemas.FILE_STATES, ("path",))
CLUSTERED_PRODUCTS = LiveTable("product_clusters", schemas.CLUSTERED_PRODUCTS)
PROFILES = LiveTable("cluster_profiles", schemas.PROFILES)


class ParseLogs(StreamingJob):
    """Parse incoming logs and append their line items to a Parquet table.

    Parsing is stateless, and Spark's file sink commits each batch's files exactly once.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Parse the files and configure a Parquet sink that appends their items."""
        items_df = parsing.parse_items(stream_df)
        return items_df.writeStream.format("parquet").option(
            "path", (self.root / "items").path
        )

    def result(self) -> DataFrame:
        """Return the items from all logs processed so far."""
        return read_parquet(self.spark, (self.root / "items").path, schemas.LINES)


class FollowUploads(LiveTableJob):
    """Parse and upsert the latest version of each log, handling duplicate and out-of-order uploads."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to log file uploads and add running counts per path and upload ID."""
        return with_seen_counts(
            parsing.filter_log_files(stream_df), ["path", "upload_id"]
        )

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Count new uploads and parse each path's latest upload if it is newer than the stored one."""
        stored_df = folder.read(FILE_STATES).select(
            "path", F.struct("*").alias("stored")
        )
        incoming_df = (
            batch_df.groupBy("path", "upload_id")
            .agg(*named_exprs(upload=incremental.LATEST_UPLOAD_EXPR, is_new=IS_NEW_KEY))
            .groupBy("path")
            .agg(*named_exprs(latest="max(upload)", n_new="count_if(is_new)"))
        )
        joined_df = runtime.materialize(
            with_expr_columns(
                incoming_df.join(stored_df, "path", "left"),
                n_uploads="zeroifnull(stored.n_uploads) + n_new",
                wins="""stored IS NULL OR struct(latest.uploaded_at, latest.upload_id)
                                        > struct(stored.uploaded_at, stored.upload_id)""",
            )
        )
        newer_uploads_df = joined_df.filter("wins").select(
            "path", "latest.*", "n_uploads"
        )
        items_df = runtime.materialize(parsing.parse_items(newer_uploads_df))
        file_totals_df = items_df.groupBy(F.col("source_file").alias("path")).agg(
            *named_exprs(n_items="count(*)", revenue="sum(line_total)")
        )
        new_states_df = with_expr_columns(
            newer_uploads_df.join(file_totals_df, "path", "left"),
            is_removed="content IS NULL",
            n_items="zeroifnull(n_items)",
            revenue="zeroifnull(revenue)",
        )
        stale_uploads_df = joined_df.filter("NOT wins")
        count_updates_df = stale_uploads_df.selectExpr(
            "stored.* EXCEPT (n_uploads)", "n_uploads"
        )
        changed_files_df = newer_uploads_df.selectExpr("path AS source_file")
        runtime.run_concurrently(
            self.spark,
            lambda: folder.upsert(incremental.ITEMS, items_df, changed_files_df),
            lambda: folder.upsert(
                FILE_STATES, count_updates_df.unionByName(new_states_df.drop("content"))
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per path with its latest upload, item count and revenue."""
        return self.published().read(FILE_STATES)

    def items(self) -> DataFrame:
        """Return the items from the latest version of each log."""
        return self.published().read(incremental.ITEMS)


class SegmentLogs(LiveTableJob):
    """Run the full pipeline as a streaming job: update the product features, refit and publish.

    A log never spans batches, and neither duplicates nor receipts span logs, so the stored ledger
    is the only state needed. Clustered products and profiles are updated in the same commit.
    """

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Update the features with the batch's clean lines and recluster all products."""
        lines_df, n_lines = runtime.materialize_with_count(
            cleaning.clean_lines(parsing.parse_items(batch_df), self.settings.year)
        )
        if not n_lines:
            return
        product_state.update_products(folder, features.build_ledger(lines_df))
        result = segmentation.segment(
            product_state.read_stored_products(folder), self.settings
        )
        runtime.run_concurrently(
            self.spark,
            lambda: folder.replace(CLUSTERED_PRODUCTS, result.products),
            lambda: folder.replace(PROFILES, result.profiles()),
        )

    def result(self) -> DataFrame:
        """Return the published products with their ``cluster`` and ``segment_group``."""
        return self.published().read(CLUSTERED_PRODUCTS)

    def profiles(self) -> DataFrame:
        """Return the published cluster profiles."""
        return self.published().read(PROFILES)
