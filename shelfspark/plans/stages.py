"""The five pipeline stages, from logs to charts. Each takes a DataFrame and writes its tables."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.operators import (
    charts,
    cleaning,
    features,
    parsing,
    profiles,
    segmentation,
)
from shelfspark.operators.projection import (
    PrincipalComponents,
    TooFewProductsError,
    require_clusters,
)
from shelfspark.operators.scaling import EXCISE, scale
from shelfspark.operators.segmentation import Segmentation
from shelfspark.schemas import CLEANING_REPORT
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder

log = logging.getLogger(__name__)

RAW_LINES = "transactions_raw"
PARSE_COUNTS = "parse_counts"
CLEAN_LINES = "transactions"
CLEANING_COUNTS = "cleaning_report"
PRODUCTS = "product_features"
CLUSTERED_PRODUCTS = "product_clusters"
PROFILES = "cluster_profiles"
UNUSABLE_PRODUCTS = "unusable_products"
K_SCORES = "k_scores"
CHARTS = "charts"


def parse(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse the logs into one row per line item, and write the rows and the parse counts.

    Raises:
        FileNotFoundError: If there are no log files.
        ValueError: If no log contains an item. Existing output is preserved on either error.
    """

    def validate_and_write_counts(items: DataFrame) -> None:
        counts = parsing.count_items(items)
        row = counts.first()
        if not row.n_lines:
            parsing.require_items(files)
        output.write(
            PARSE_COUNTS,
            runtime.create_small_dataframe(output.spark, [row], counts.schema),
        )
        log.info("Parsed %d files into %d lines of %d receipts and %d products.", *row)

    if output.is_complete(RAW_LINES):
        parsing.require_items(files)
    output.write(
        RAW_LINES, parsing.parse_items(files), inspect=validate_and_write_counts
    )
    return output.read(RAW_LINES)


def clean(
    raw: DataFrame, output: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the valid lines, and a cleaning report built from metrics observed during the write."""
    observation = Observation()
    validated = cleaning.deduplicate_and_validate(raw, settings.year).observe(
        observation, *cleaning.report_aggregates()
    )
    output.write(CLEAN_LINES, cleaning.select_valid_lines(validated))

    counts = {name: observation.get.get(name, 0) for name in CLEANING_REPORT.names}
    report = runtime.create_small_dataframe(
        output.spark, [tuple(counts.values())], CLEANING_REPORT
    )
    output.write(CLEANING_COUNTS, report)
    log.info("Cleaning report: %s", counts)
    return output.read(CLEAN_LINES)


def build_features(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Aggregate clean lines into product features and write them in descending revenue order."""
    products = runtime.materialize(features.product_features(lines))
    log.info("Wrote %s", output.write(PRODUCTS, charts.sort_by_revenue(products)))
    return products


def cluster(
    products: DataFrame,
    output: OutputFolder,
    settings: Settings = DEFAULTS,
    within: tuple[str, ...] = (),
) -> Segmentation:
    """Segment the products and write the assignments, cluster profiles, k scores and model.

    Raises:
        ValueError: If all products are clustered together and there is no valid k.
    """
    result = segmentation.segment(products, settings, within)
    if not settings.separate_excise:
        segmentation.require_valid_k(result.scores, settings)
    paths = output.write_all(
        {
            CLUSTERED_PRODUCTS: charts.sort_by_revenue(result.products),
            PROFILES: result.profiles().orderBy(*result.within, "revenue_rank"),
            UNUSABLE_PRODUCTS: result.set_aside,
            K_SCORES: result.scores,
            **result.model.as_tables(),
        }
    )
    log.info("Wrote %s", ", ".join(paths))
    return result


def report(
    clustered: DataFrame,
    output: OutputFolder,
    settings: Settings = DEFAULTS,
    scores: DataFrame | None = None,
) -> list[str]:
    """Write the data table for each chart and return the output paths.

    The charts cover the usable products, all scaled together. The k curve shows the non-excise rows
    of ``scores``; if ``scores`` is None, it is computed over all products. The k curve is omitted if
    there is no valid k, and the PCA projection is omitted if there are fewer than two products.

    Raises:
        ValueError: If the products have no ``cluster``.
    """
    require_clusters(clustered)
    scaled = runtime.materialize(scale(clustered, settings=settings))
    folder = output.subfolder(CHARTS)
    jobs = (
        partial(_write_k_curve, scaled, scores, folder, settings),
        partial(_write_pca_projection, scaled, folder, settings),
        lambda: [
            folder.write(
                "feature_box_stats", charts.compute_box_stats(scaled, settings)
            )
        ],
        lambda: folder.write_all(
            {
                "top_by_quantity": charts.top_by_quantity(scaled),
                "top_by_revenue": charts.top_by_revenue(scaled),
                "log_histograms": charts.log_histograms(scaled),
                "feature_correlation": charts.compute_correlations(scaled, settings),
                "cluster_sizes": profiles.cluster_sizes(scaled).orderBy("cluster"),
            }
        ),
    )
    paths = sorted(
        path
        for job_paths in runtime.run_concurrently(output.spark, *jobs)
        for path in job_paths
    )
    log.info("Wrote %s", ", ".join(paths))
    return paths


def _write_k_curve(
    scaled: DataFrame,
    scores: DataFrame | None,
    folder: OutputFolder,
    settings: Settings,
) -> list[str]:
    if scores is None:
        pooled_settings = replace(settings, separate_excise=False)
        scores = segmentation.compute_k_scores(scaled.drop("point"), pooled_settings)
    curve = scores.filter(F.col("segment_group") != EXCISE).drop("segment_group")
    if curve.take(1):
        return [folder.write("k_curve", curve)]
    folder.empty_if_present("k_curve")
    return []


def _write_pca_projection(
    scaled: DataFrame, folder: OutputFolder, settings: Settings
) -> list[str]:
    try:
        pca = PrincipalComponents.fit(scaled, settings)
    except TooFewProductsError as error:
        log.warning("There is no map of segments. %s", error)
        folder.empty_if_present("pca_projection")
        folder.empty_if_present("pca_components")
        return []
    return folder.write_all(
        {
            "pca_projection": pca.project(scaled),
            "pca_components": pca.as_table(folder.spark),
        }
    )
