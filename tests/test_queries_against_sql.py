"""Check each query that has a SQL equivalent against DuckDB results on the same tables."""

import pytest

from shelfspark.queries import (
    cleaning,
    cleaning_sql,
    lines,
    lines_sql,
    logs,
    logs_sql,
    merchandising,
    merchandising_sql,
    products,
    products_sql,
    stored_segments,
    stored_segments_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_tables_equal

QUERIES = {
    logs.parse_receipts: logs_sql.PARSED_ITEMS,
    logs.log_file_inventory: logs_sql.LOG_FILE_INVENTORY,
    logs.classify_receipt_lines: logs_sql.CLASSIFIED_LINES,
    logs.skipped_receipt_lines: logs_sql.SKIPPED_LINES,
    logs.preview_parsed_lines: logs_sql.FIRST_ITEMS,
    logs.dataset_overview: logs_sql.DATASET_OVERVIEW,
    logs.reconcile_receipt_totals: logs_sql.RECONCILED_TOTALS,
    logs.missing_daily_logs: logs_sql.MISSING_DAILY_LOGS,
    logs.receipts_in_several_logs: logs_sql.RECEIPTS_IN_SEVERAL_LOGS,
    logs.upsert_log_uploads: logs_sql.ITEMS_AFTER_UPLOADS,
    logs.refresh_product_features: logs_sql.FEATURES_AFTER_UPLOADS,
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.cleaning_report: cleaning_sql.CLEANING_REPORT,
    cleaning.cleaning_report_by_file: cleaning_sql.CLEANING_REPORT_BY_FILE,
    cleaning.rejected_lines: cleaning_sql.REJECTED_LINES,
    cleaning.unreadable_values: cleaning_sql.UNREADABLE_VALUES,
    cleaning.top_revenue_from_raw: cleaning_sql.TOP_REVENUE_FROM_RAW,
    lines.check_clean_lines: lines_sql.CHECK_CLEAN_LINES,
    lines.describe_transactions: lines_sql.DESCRIBE_TRANSACTIONS,
    lines.product_features: lines_sql.PRODUCT_FEATURES,
    lines.aggregate_products: lines_sql.AGGREGATE_PRODUCTS,
    lines.temporal_features: lines_sql.TEMPORAL_FEATURES,
    lines.product_name_variants: lines_sql.PRODUCT_NAME_VARIANTS,
    lines.month_end_features: lines_sql.MONTH_END_FEATURES,
    products.top_by_quantity: products_sql.TOP_BY_QUANTITY,
    products.top_by_revenue: products_sql.TOP_BY_REVENUE,
    products.revenue_concentration: products_sql.REVENUE_CONCENTRATION,
    products.log_histograms: products_sql.LOG_HISTOGRAMS,
    products.feature_correlation: products_sql.FEATURE_CORRELATION,
    products.feature_box_stats: products_sql.FEATURE_BOX_STATS,
    products.feature_outliers: products_sql.FEATURE_OUTLIERS,
    products.scaler_statistics: products_sql.SCALER_STATISTICS,
    products.validate_features: products_sql.FEATURE_VALIDITY,
    products.scale_features: products_sql.SCALED_FEATURES,
    stored_segments.cluster_sizes: stored_segments_sql.CLUSTER_SIZES,
    stored_segments.cluster_profiles: stored_segments_sql.CLUSTER_PROFILES,
    stored_segments.segment_category_mix: stored_segments_sql.SEGMENT_CATEGORY_MIX,
    stored_segments.cluster_centroids: stored_segments_sql.CLUSTER_CENTROIDS,
    stored_segments.cluster_inertia: stored_segments_sql.CLUSTER_INERTIA,
    stored_segments.segment_exemplars: stored_segments_sql.SEGMENT_EXEMPLARS,
    stored_segments.misplaced_products: stored_segments_sql.MISPLACED_PRODUCTS,
    stored_segments.segment_migration: stored_segments_sql.SEGMENT_MIGRATION,
    stored_segments.assign_to_stored_segments: stored_segments_sql.ASSIGNED_SEGMENTS,
    merchandising.segment_monthly_revenue: merchandising_sql.SEGMENT_MONTHLY_REVENUE,
    merchandising.delisting_shortlist: merchandising_sql.DELISTING_SHORTLIST,
    merchandising.daily_demand_stats: merchandising_sql.DAILY_DEMAND_STATS,
    merchandising.promotion_response: merchandising_sql.PROMOTION_RESPONSE,
    merchandising.product_seasonality: merchandising_sql.PRODUCT_SEASONALITY,
    merchandising.bundle_candidates: merchandising_sql.BUNDLE_CANDIDATES,
    merchandising.shelf_price_history: merchandising_sql.SHELF_PRICE_HISTORY,
    merchandising.profile_exported_sales: merchandising_sql.EXPORTED_SALES_PROFILES,
    streams.stream_parse_receipts: logs_sql.PARSED_ITEMS,
    streams.stream_log_uploads: logs_sql.CURRENT_UPLOADS,
    streams.stream_clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    streams.stream_product_features: lines_sql.PRODUCT_FEATURES,
    streams.stream_daily_segment_sales: streams_sql.DAILY_SEGMENT_SALES,
    streams.stream_segment_assignment: streams_sql.CURRENT_SEGMENTS,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, run_sql, query):
    assert_tables_equal(query(spark, data_dir), run_sql(QUERIES[query]))
