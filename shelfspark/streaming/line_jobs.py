"""Streaming jobs that process incoming line items."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import runtime, schemas
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators import cleaning, demand, features
from shelfspark.operators.segment_model import SegmentModel, with_stored_cluster
from shelfspark.plans import product_state
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.live_tables import LiveFolder, LiveTable
from shelfspark.streaming.job import IS_NEW_KEY, LiveTableJob, with_seen_counts

CLEAN_LINES = LiveTable("transactions", schemas.FRACTIONAL_LINES)
CLEANING_REPORT = LiveTable("cleaning_report", schemas.CLEANING_REPORT)
DAILY_SALES = LiveTable(
    "daily_segment_sales",
    schemas.DAILY_SEGMENT_SALES,
    ("sale_date", "station", "cluster"),
)
ASSIGNMENTS = LiveTable("assignments", schemas.ASSIGNMENTS, ("product_code",))

_PRODUCT_RECEIPT_KEY = ("product_code", "transaction_uid")


class CleanLines(LiveTableJob):
    """Clean incoming raw text lines and deduplicate them across all batches."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Coerce types and add a running count per distinct row. State is keyed by row hash only."""
        coerced_df = cleaning.coerce_types(stream_df)
        row_json = F.to_json(
            F.array(*(coerced_df[name].cast("string") for name in stream_df.columns))
        )
        digest = F.unhex(F.sha2(row_json, 256)).alias("digest")
        return with_seen_counts(
            coerced_df.select(digest, F.struct("*").alias("line")), ["digest"]
        )

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Append the new clean rows and add the batch's counts to the report."""
        deduplicated_df = batch_df.groupBy("digest").agg(
            *named_exprs(
                line="first(line, true)", copies="count(line)", is_new=IS_NEW_KEY
            )
        )
        validated_df = deduplicated_df.select("line.*", "copies", "is_new").withColumn(
            "broken_rule", cleaning.first_violated_rule(self.settings.year)
        )
        observation = Observation()
        observed_df = validated_df.observe(
            observation, *cleaning.report_aggregates(is_distinct="is_new")
        )
        folder.upsert(
            CLEAN_LINES, cleaning.select_valid_lines(observed_df.filter("is_new"))
        )

        previous_report = folder.read(CLEANING_REPORT).first()
        totals = [
            observation.get.get(name, 0)
            + (previous_report[name] if previous_report else 0)
            for name in CLEANING_REPORT.schema.names
        ]
        report_df = runtime.create_small_dataframe(
            self.spark, [totals], CLEANING_REPORT.schema
        )
        folder.replace(CLEANING_REPORT, report_df)

    def result(self) -> DataFrame:
        """Return all clean lines committed so far."""
        return self.published().read(CLEAN_LINES)

    def report(self) -> DataFrame:
        """Return the cumulative cleaning report."""
        return self.published().read(CLEANING_REPORT)


class ProductSalesJob(LiveTableJob):
    """Base class for jobs that track per-product sales in a stored ledger."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each line to a ledger entry and add running counts per product and receipt."""
        return with_seen_counts(
            features.lines_to_ledger_entries(stream_df, by=["transaction_uid"]),
            _PRODUCT_RECEIPT_KEY,
        )

    @staticmethod
    def entries(batch_df: DataFrame) -> DataFrame:
        """Build a batch's ledger entries. A receipt that spans batches is counted only in the first."""
        batch_df = runtime.materialize(batch_df)
        receipt_counts_df = batch_df.groupBy(*_PRODUCT_RECEIPT_KEY).agg(
            *named_exprs(receipts=f"INT({IS_NEW_KEY})")
        )
        line_entries_df = batch_df.filter("n_seen IS NULL").drop(
            "transaction_uid", "n_seen"
        )
        return line_entries_df.unionByName(
            features.receipt_counts_to_ledger_entries(receipt_counts_df)
        )


class ProductFeatures(ProductSalesJob):
    """Incrementally update the product table from incoming clean lines."""

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Apply the batch to the ledger and update the product table."""
        product_state.update_products(folder, self.entries(batch_df))

    def result(self) -> DataFrame:
        """Return the product table aggregated over all lines processed so far."""
        return product_state.read_stored_products(self.published())


class AssignSegments(ProductSalesJob):
    """Incrementally assign each product to its nearest stored segment and flag segment changes."""

    def __init__(
        self,
        spark: SparkSession,
        clustered_df: DataFrame,
        root: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root, settings)
        self.clustered = clustered_df
        self.model = SegmentModel.from_labels(clustered_df, settings).materialized()

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Apply the batch to the ledger and score the affected products."""

        def upsert_assignments(monthly_df: DataFrame, _: DataFrame) -> None:
            assigned_df = self.model.assign(features.product_totals(monthly_df))
            with_prior_df = with_stored_cluster(
                assigned_df, self.clustered, "prior_cluster"
            )
            flagged_df = with_expr_columns(
                with_prior_df, has_moved="(cluster != prior_cluster) IS TRUE"
            )
            folder.upsert(ASSIGNMENTS, flagged_df)

        product_state.apply_ledger_entries(
            folder, self.entries(batch_df), upsert_assignments
        )

    def result(self) -> DataFrame:
        """Return one segment assignment per product sold so far."""
        return self.published().read(ASSIGNMENTS)


class DailySegmentSales(LiveTableJob):
    """Aggregate daily sales per station and stored segment. Late lines count toward their sale date."""

    def __init__(
        self,
        spark: SparkSession,
        clustered_df: DataFrame,
        root: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root, settings)
        self.clustered = clustered_df

    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Add the batch's sales to the totals of the affected days."""
        folder.add(
            DAILY_SALES,
            runtime.materialize(demand.daily_sales(batch_df, self.clustered)),
        )

    def result(self) -> DataFrame:
        """Return one row per day, station and cluster with at least one line item."""
        return self.published().read(DAILY_SALES)
