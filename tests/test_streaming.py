"""Tests that streaming jobs match their batch equivalents across micro-batches, restarts and crashes."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfspark import Settings, schemas
from shelfspark.operators import cleaning, demand, features, parsing, segmentation
from shelfspark.operators.segment_model import SegmentModel
from shelfspark.sources.filesystem import Location
from shelfspark.sources.logs import stream_logs
from shelfspark.sources.tables import stream_parquet
from shelfspark.streaming import line_jobs, log_jobs
from tests.support import builders as make
from tests.support.builders import (
    header,
    item,
    line,
    make_log_bytes,
    make_text_line,
    make_upload,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over three micro-batches with injected failures.

    The job fails before the second batch commits and after the third, and is restarted each time.
    """
    original_publish_json = Location.publish_json

    def fail_before_commit(*_):
        raise ConnectionError("made-up crash")

    def fail_after_commit(location, content):
        original_publish_json(location, content)
        fail_before_commit()

    def run_job(job_factory, schema, batches):
        def drain_stream():
            return job_factory(tmp_path / "job").drain(
                stream_parquet(spark, tmp_path / "in", schema)
            )

        for rows, failing_publish in zip(
            batches, (None, fail_before_commit, fail_after_commit), strict=True
        ):
            make.write_stream_batch(tmp_path / "in", rows, schema)
            if failing_publish:
                with monkeypatch.context() as patch:
                    patch.setattr(Location, "publish_json", failing_publish)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        drain_stream()
            job = drain_stream()
        return job

    return run_job


def flatten_batches(batches):
    return [row for rows in batches for row in rows]


def test_late_arriving_logs_are_parsed_exactly_once(spark, tmp_path):
    log_dir = tmp_path / "logs"
    logs = make.generate_shop_logs(days=3) | {"junk.TXT": b"x", "a.bak": b"x"}
    log_dir.mkdir()
    for age_years, (name, content) in enumerate(logs.items()):
        (log_dir / name).write_bytes(content)
        mtime = datetime(2025 - age_years, 6, 1).timestamp()
        os.utime(log_dir / name, (mtime, mtime))
        job = log_jobs.ParseLogs(spark, tmp_path / "job").drain(
            stream_logs(spark, log_dir)
        )
    assert_tables_equal(job.result(), parsing.parse_items(make.make_log_files_df(logs)))


def test_older_upload_does_not_overwrite_newer_upload(spark, feed):
    old_log = make_log_bytes(header(), item("1"))
    new_log = make_log_bytes(header(), item("2", price=7), item("2", price=7))
    batches = [
        [
            make_upload(5, "a.TXT", 2, old_log),
            make_upload(5, "a.TXT", 2, old_log),
            make_upload(1, "b.TXT", 1, old_log),
        ],
        [
            make_upload(6, "a.TXT", 2, new_log),
            make_upload(2, "b.TXT", 9, None),
            make_upload(8, "c.tmp", 1, old_log),
        ],
        [
            make_upload(5, "a.TXT", 2, old_log),
            make_upload(9, "a.TXT", 1, old_log),
            make_upload(3, "b.TXT", 5, new_log),
        ],
    ]
    job = feed(
        lambda root: log_jobs.FollowUploads(spark, root), schemas.LOG_UPLOADS, batches
    )
    assert_rows_equal(
        job.result(),
        [
            ("a.TXT", 6, datetime(2025, 7, 2), 3, False, 2, 14),
            ("b.TXT", 2, datetime(2025, 7, 9), 3, True, 0, 0),
        ],
    )
    assert_tables_equal(
        job.items(), parsing.parse_items(make.make_log_files_df({"a.TXT": new_log}))
    )


def test_published_segments_reflect_all_logs(spark, feed):
    settings = Settings(k_max=3, restarts=3)
    logs = make.generate_shop_logs() | {
        "late.TXT": make_log_bytes(header(), item("0100", "MIE **"))
    }
    rows = make.make_log_rows(logs)
    batches = [make.make_log_rows({"notes.TXT": b"no items"}), rows[:4], rows[4:]]
    job = feed(
        lambda root: log_jobs.SegmentLogs(spark, root, settings),
        schemas.LOG_FILES,
        batches,
    )
    cleaned_df = cleaning.clean_lines(
        parsing.parse_items(make.make_log_files_df(logs)), 2025
    )
    expected = segmentation.segment(features.product_features(cleaned_df), settings)
    assert_tables_equal(job.result(), expected.products)
    assert_tables_equal(job.profiles(), expected.profiles())


def test_duplicates_are_removed_across_batches(spark, feed):
    invalid_row = make_text_line(quantity="0")
    row_with_nulls = make_text_line(station=None, line_discount=None)
    batches = [
        [
            make_text_line(),
            make_text_line(),
            invalid_row,
            make_text_line(transaction_datetime="2999-01-01 00:00:00"),
        ],
        [
            make_text_line(quantity="+1.0", line_discount="-0"),
            invalid_row,
            row_with_nulls,
            make_text_line(is_excise="no"),
        ],
        [
            row_with_nulls,
            make_text_line(quantity="1.5"),
            make_text_line(transaction_datetime="NaT"),
        ],
    ]
    job = feed(
        lambda root: line_jobs.CleanLines(spark, root), schemas.TEXT_LINES, batches
    )
    all_lines_df = make.make_text_lines_df(*flatten_batches(batches))
    assert_tables_equal(job.result(), cleaning.clean_lines(all_lines_df, 2025))
    assert collect_tuples(job.report()) == [(11, 4, 1, 1, 0, 1, 4)]


SALES_BATCHES = [
    [
        line("A", "r1", "2025-03-01 10:00:00", product_name="LATER LOSES"),
        line("B", "r1", "2025-03-01 10:00:00", quantity=900, station=None),
        line("Z", "r1", "2025-03-01 10:00:00", quantity=0),
    ],
    [
        *[line("A", "r1", "2025-03-01 10:00:00", line_discount=None)] * 2,
        line("N", "r2", "2025-03-01 23:59:59", station=None, line_discount=-5),
    ],
    [
        line("A", "r3", "2025-01-06 10:00:00", quantity=5),
        line("N", "r2", "2025-03-02 00:00:00", is_excise=True),
        line("N", "r4", "2025-03-01 08:00:00", station=None),
    ],
]


def prior_clustered_products():
    return make.clustered(
        make.make_product("A", 5, 1),
        make.make_product("B", 6, 1),
        make.make_product("Z", 900, 2),
    )


def test_features_count_receipts_days_and_names_across_batches(spark, feed):
    job = feed(
        lambda root: line_jobs.ProductFeatures(spark, root),
        schemas.LINES,
        SALES_BATCHES,
    )
    assert_tables_equal(
        job.result(),
        features.product_features(make.lines(*flatten_batches(SALES_BATCHES))),
    )


def test_late_arriving_lines_update_daily_sales(spark, feed):
    job = feed(
        lambda root: line_jobs.DailySegmentSales(
            spark, prior_clustered_products(), root
        ),
        schemas.LINES,
        SALES_BATCHES,
    )
    assert_tables_equal(
        job.result(),
        demand.daily_sales(
            make.lines(*flatten_batches(SALES_BATCHES)), prior_clustered_products()
        ),
    )


def test_assignments_reflect_cumulative_sales(spark, feed):
    job = feed(
        lambda root: line_jobs.AssignSegments(spark, prior_clustered_products(), root),
        schemas.LINES,
        SALES_BATCHES,
    )
    features_df = features.product_features(make.lines(*flatten_batches(SALES_BATCHES)))
    expected_df = SegmentModel.from_labels(prior_clustered_products()).assign(
        features_df
    )
    common_columns = schemas.ASSIGNMENTS.names[:4]
    assert_tables_equal(
        job.result().select(*common_columns), expected_df.select(*common_columns)
    )
    assert_rows_equal(
        job.result().select("product_code", "cluster", "prior_cluster", "has_moved"),
        [
            ("A", 1, 1, False),
            ("B", 2, 1, True),
            ("Z", None, 2, False),
            ("N", None, None, False),
        ],
    )


def test_single_query_processes_backlog_in_multiple_batches(spark, tmp_path):
    for rows in [*SALES_BATCHES, []]:
        make.write_stream_batch(tmp_path / "in", rows, schemas.LINES)
    stream_df = stream_parquet(spark, tmp_path / "in", schemas.LINES, files_per_batch=1)
    job = line_jobs.ProductFeatures(spark, tmp_path / "job").drain(stream_df)
    assert job.published().version == 3
    assert_tables_equal(
        job.result(),
        features.product_features(make.lines(*flatten_batches(SALES_BATCHES))),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
