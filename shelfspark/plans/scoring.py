"""Assign products to the segments of an earlier run, without refitting."""

import logging

from pyspark.sql import DataFrame

from shelfspark.operators.scaling import filter_usable_products
from shelfspark.operators.segment_model import MODEL_TABLES, SegmentModel
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder

log = logging.getLogger(__name__)


def load_model(folder: OutputFolder, settings: Settings = DEFAULTS) -> SegmentModel:
    """Load the model from ``folder``. ``settings`` must match those it was saved with."""
    return SegmentModel.from_tables(*map(folder.read, MODEL_TABLES), settings)


def score_products(
    products: DataFrame,
    model_folder: OutputFolder,
    output: OutputFolder,
    settings: Settings = DEFAULTS,
) -> str:
    """Write the usable products with their nearest stored cluster and distance to its centre."""
    scored = load_model(model_folder, settings).assign(
        filter_usable_products(products, settings)
    )
    path = output.write("scored_products", scored)
    log.info("Wrote %s", path)
    return path
