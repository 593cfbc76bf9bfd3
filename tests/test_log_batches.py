"""Tests that jobs send logs to Python in Arrow batches of a few MB. All logs are synthetic."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfspark import runtime, schemas
from shelfspark.functions import text
from shelfspark.operators import parsing
from shelfspark.plans.full_run import PipelineRun
from shelfspark.queries import clustering, logs, streams
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.tables import get_table_path
from tests.support.builders import (
    make_arrow_table,
    header,
    item,
    make_log_rows,
    make_log_bytes,
    make_single_log_df,
    make_upload,
)
from tests.support.compare import collect_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_LOGS = 24
CODES = ["1", "2", "3"]
LOG = make_log_bytes(
    "=" * (1 << 18), header(), *(item(code, units=int(code)) for code in CODES)
)
EXPECTED_UNITS_SOLD = {code: int(code) * N_LOGS for code in CODES}


@pytest.fixture(autouse=True)
def large_batches_fail(spark, monkeypatch):
    """Unset the batch size limit, send all logs to one task, and fail on oversized batches."""
    original_decode = text._lines_of

    def decode_with_size_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise ValueError(f"The decoder was sent {batch.nbytes} bytes at once.")
            yield from original_decode(iter([batch]))

    monkeypatch.setattr(text, "_lines_of", decode_with_size_check)
    monkeypatch.setattr(runtime, "leaves_cores_idle", lambda df: False)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.fixture
def folder(tmp_path):
    rows = make_log_rows({f"{i}.TXT": LOG for i in range(N_LOGS)})
    pq.write_table(
        make_arrow_table(rows, schemas.LOG_FILES),
        get_table_path(tmp_path, "receipt_logs"),
    )
    return str(tmp_path)


def collect_units_sold(products_df) -> dict[str, int]:
    return dict(collect_tuples(products_df, "product_code", "total_quantity_sold"))


def test_session_batch_limit_is_preserved(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    assert parsing.parse_items(make_single_log_df(header(), item())).count() == 1
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "16m"


def test_resumed_run_decodes_small_batches(spark, folder):
    source = get_table_path(folder, "receipt_logs")
    output = OutputFolder(spark)
    PipelineRun(source, output).start(stop_after="clean")
    resumed_run = PipelineRun(source, OutputFolder(spark, output.root.path))
    resumed_run.resume()
    assert collect_units_sold(resumed_run.clustered_products()) == EXPECTED_UNITS_SOLD


def test_dataset_overview_decodes_small_batches(spark, folder):
    counts = dict(
        collect_tuples(logs.dataset_overview(spark, folder), "stage", "n_lines")
    )
    assert counts == dict.fromkeys(["parsed", "clean"], N_LOGS * len(CODES))


def test_upsert_log_uploads_decodes_small_batches(spark, folder):
    rows = [make_upload(i, f"{i + 1}.TXT", 1, LOG) for i in range(N_LOGS)]
    pq.write_table(
        make_arrow_table(rows, schemas.LOG_UPLOADS),
        get_table_path(folder, "log_uploads"),
    )
    assert logs.upsert_log_uploads(spark, folder).count() == (N_LOGS + 1) * len(CODES)


def test_streaming_pipeline_decodes_small_batches(spark, folder):
    assert (
        collect_units_sold(streams.stream_logs_to_segments(spark, folder))
        == EXPECTED_UNITS_SOLD
    )


def test_line_classification_decodes_small_batches(spark, folder):
    assert logs.classify_receipt_lines(spark, folder).count() == N_LOGS * len(
        LOG.splitlines()
    )


def test_duplicate_receipt_detection_decodes_small_batches(spark, folder):
    duplicates = collect_tuples(
        logs.receipts_in_several_logs(spark, folder), "n_files", "extra_lines"
    )
    assert duplicates == [(N_LOGS, (N_LOGS - 1) * len(CODES))]


def test_full_pipeline_decodes_small_batches(spark, folder):
    assert (
        collect_units_sold(clustering.logs_to_segments(spark, folder))
        == EXPECTED_UNITS_SOLD
    )


def test_parse_stage_decodes_small_batches(spark, folder):
    assert logs.parse_receipts(spark, folder).count() == N_LOGS * len(CODES)


def test_file_inventory_decodes_small_batches(spark, folder):
    actual = collect_tuples(
        logs.log_file_inventory(spark, folder), "n_bytes", "n_items"
    )
    assert actual == [(len(LOG), len(CODES))] * N_LOGS


def test_totals_reconciliation_decodes_small_batches(spark, folder):
    actual = collect_tuples(
        logs.reconcile_receipt_totals(spark, folder), "n_items", "status"
    )
    assert actual == [(len(CODES), "no_total")] * N_LOGS


def test_segment_summary_decodes_small_batches(spark, folder):
    summary_df = clustering.logs_to_segment_summary(spark, folder)
    product_counts = dict(
        collect_tuples(summary_df.groupBy("population").sum("n_products"))
    )
    assert product_counts == dict.fromkeys(["all", "general"], len(CODES))
