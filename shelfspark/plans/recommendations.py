"""Apply stored segments to this year's sales and write the resulting reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shelfspark import runtime, schemas
from shelfspark.operators import bundles, demand, features, profiles
from shelfspark.operators.lookups import join_lookup
from shelfspark.operators.segment_model import with_stored_cluster
from shelfspark.plans import stages
from shelfspark.sources.csv_tables import read_external_csv
from shelfspark.sources.exports import OutputFolder

log = logging.getLogger(__name__)

ACTION_PLAN = "action_plan"
NAMED_SEGMENTS = "named_segments"

_ADVICE_COLUMNS = ("segment_name", "stock_advice", "shelf_advice", "promotion_advice")


def write_action_plan(
    lines: DataFrame, clustered: DataFrame, quotes: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write one row of recommendations per sold or stored product, by descending revenue.

    Each row has the segment name and advice, the reorder point for the lead times in ``quotes``,
    the promotion uplift, the best bundle partner, and a delisting review flag. Each is computed
    independently over the full input and none overrides another. All have one row per product, so
    the joins shuffle no sales lines. The named segments are written alongside the plan.
    """
    monthly_sales = features.aggregate_ledger_by_month(
        features.lines_to_ledger_entries(lines)
    )
    bundle_candidates = bundles.find_bundle_candidates(lines, clustered, count=1)
    plan_inputs = (
        profiles.name_segments(clustered),
        features.product_totals_with_names(monthly_sales).select(
            "product_code", "product_name", "revenue"
        ),
        demand.reorder_points(lines, clustered, quotes).select(
            "product_code", "reorder_point"
        ),
        demand.promotion_response(lines, clustered).select("product_code", "uplift"),
        demand.delisting_shortlist(lines, clustered).selectExpr(
            "product_code", "true AS idle"
        ),
        bundle_candidates.selectExpr("premium_code AS product_code", "fast_code"),
    )
    segments, sold_products, *recommendations = runtime.run_concurrently(
        output.spark, *(partial(runtime.materialize, df) for df in plan_inputs)
    )

    stored_products = clustered.selectExpr(
        "product_code", "product_name AS stored_name", "cluster"
    )
    joined = sold_products.join(stored_products, "product_code", "full")
    for recommendation in recommendations:
        joined = joined.join(recommendation, "product_code", "left")
    plan = runtime.materialize(
        join_lookup(
            joined, segments.select("cluster", *_ADVICE_COLUMNS), ["cluster"]
        ).selectExpr(
            "product_code",
            "coalesce(product_name, stored_name) AS product_name",
            "zeroifnull(revenue) AS revenue",
            "cluster",
            *_ADVICE_COLUMNS,
            "zeroifnull(reorder_point) AS reorder_point",
            "uplift AS promo_uplift",
            "fast_code AS bundle_with",
            "idle IS TRUE AS review_delisting",
        )
    )
    sorted_plan = plan.orderBy("revenue", "product_code", ascending=[False, True])
    paths = output.write_all({ACTION_PLAN: sorted_plan, NAMED_SEGMENTS: segments})
    log.info("Wrote %s", ", ".join(paths))
    return plan


def profile_sales(
    csv_path: str, labelled: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write profiles of the clusters in ``labelled``, computed from a CSV of cleaned sales lines.

    No model is fitted. Products without a label are grouped under a null cluster.
    """
    lines = read_external_csv(
        output.spark,
        csv_path,
        schemas.EXPORTED_LINES,
        schemas.PROVENANCE_COLUMNS,
        keep_empty_text=True,
    )
    products = with_stored_cluster(features.product_features(lines), labelled)
    cluster_profiles = runtime.materialize(
        profiles.build_cluster_profiles(products, with_habits=True)
    )
    log.info(
        "Wrote %s",
        output.write(stages.PROFILES, cluster_profiles.orderBy("revenue_rank")),
    )
    return cluster_profiles.drop("segment_group", "revenue_rank")
