"""Tests for pipeline stages, full runs, incremental merges and the CLI, using synthetic logs."""

import csv
import os
from pathlib import Path

import pytest

from shelfspark import Settings, cli, schemas
from shelfspark.operators import cleaning, features, parsing
from shelfspark.plans import stages
from shelfspark.plans.full_run import STAGES, PipelineRun
from shelfspark.plans.incremental import FeatureStore, ItemStore
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.filesystem import Location
from shelfspark.sources.live_tables import LiveFolder
from tests.support import builders as make
from tests.support.builders import header, item, make_log_bytes, make_upload
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples

FAST_SETTINGS = Settings(k_max=3, restarts=3)
FAST_FLAGS = ("--k-max", 3, "--restarts", 3)


def command(*args) -> int:
    return cli.main([str(arg) for arg in args])


def list_data_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


def write_logs(folder: Path, logs: dict[str, bytes]) -> Path:
    folder.mkdir()
    for name, content in logs.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture(scope="module")
def log_folder(tmp_path_factory):
    return write_logs(
        tmp_path_factory.mktemp("shop") / "logs", make.generate_shop_logs()
    )


@pytest.fixture(scope="module")
def finished(spark, log_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("finished")
    assert (
        command("run", "--logs", log_folder, "--output", output_dir, *FAST_FLAGS) == 0
    )
    return OutputFolder(spark, output_dir)


def test_run_writes_products_sorted_by_revenue_and_all_charts(finished):
    for table in (stages.PRODUCTS, stages.CLUSTERED_PRODUCTS, stages.PROFILES):
        parts = (
            part.read_text("utf-8").splitlines()
            for part in list_data_files(Path(finished.path(table)))
        )
        revenues = [
            int(row["total_revenue"]) for part in parts for row in csv.DictReader(part)
        ]
        assert revenues == sorted(revenues, reverse=True)
        assert (
            sum(revenues)
            == finished.read(stages.CLEAN_LINES).toPandas().line_total.sum()
        )
    chart_names = [path.name for path in Path(finished.path(stages.CHARTS)).iterdir()]
    assert len(chart_names) == 9 and all(
        finished.read(f"charts/{name}").count() for name in chart_names
    )
    general_scores_df = finished.read(stages.K_SCORES).where(
        "segment_group = 'general'"
    )
    assert_tables_equal(
        finished.read("charts/k_curve"), general_scores_df.drop("segment_group")
    )
    n_lines = finished.read(stages.RAW_LINES).count()
    assert collect_tuples(finished.read(stages.PARSE_COUNTS)) == [(6, n_lines, 36, 21)]
    assert collect_tuples(finished.read(stages.CLEANING_COUNTS)) == [
        (n_lines, 0, 0, 0, 0, 0, n_lines)
    ]


def test_resumed_run_skips_finished_stages_and_matches_full_run(
    spark, finished, tmp_path
):
    log_dir = write_logs(tmp_path / "logs", make.generate_shop_logs())
    output_dir = tmp_path / "out"
    PipelineRun(log_dir, OutputFolder(spark, output_dir), FAST_SETTINGS).start(
        stop_after="clean"
    )
    files_before = list_data_files(output_dir)
    make.lines(make.line()).write.csv(str(output_dir / stages.PRODUCTS))
    for log_path in log_dir.iterdir():
        log_path.write_bytes(b"")

    resumed_run = PipelineRun(log_dir, OutputFolder(spark, output_dir), FAST_SETTINGS)
    assert resumed_run.finished_stages() == ["parse", "clean"]
    resumed_run.resume()
    assert resumed_run.finished_stages() == list(STAGES)
    assert set(files_before) < set(list_data_files(output_dir))
    assert_tables_equal(
        resumed_run.clustered_products(), finished.read(stages.CLUSTERED_PRODUCTS)
    )
    assert ("0100", 'MIE, "RASA" \\0 É') in collect_tuples(
        resumed_run.clustered_products(), "product_code", "product_name"
    )


def test_parameter_changes_invalidate_affected_stages(finished, log_folder):
    assert PipelineRun(
        os.path.relpath(log_folder), finished, FAST_SETTINGS
    ).finished_stages() == list(STAGES)
    assert PipelineRun(log_folder, finished, Settings()).finished_stages() == list(
        STAGES[:3]
    )
    assert PipelineRun(log_folder, finished, Settings(year=2024)).finished_stages() == [
        "parse"
    ]
    assert PipelineRun("other logs", finished, FAST_SETTINGS).finished_stages() == []


def test_rerunning_stage_invalidates_downstream_stages(spark, log_folder, tmp_path):
    run = PipelineRun(log_folder, OutputFolder(spark, tmp_path, "parquet"))
    run.start(stop_after="clean")
    row_count = run.output.read(stages.RAW_LINES).count()
    run.run_stage("parse")
    assert run.finished_stages() == ["parse"]
    assert run.output.read(stages.RAW_LINES).count() == row_count
    with pytest.raises(FileNotFoundError, match="clean stage's table is out of date"):
        run.run_stage("features")


def test_initial_parse_without_items_leaves_no_complete_table(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(ValueError, match="No log holds an item"):
        stages.parse(make.make_single_log_df("nothing"), output)
    assert not output.is_complete(stages.RAW_LINES)


def test_features_command_reads_single_csv_with_microseconds_and_decimals(
    spark, tmp_path
):
    rows = [
        make.line("007", time="2025-01-04 23:59:59.250000", unit_price=5500),
        make.line("008", unit_price=2**62 + 1, line_discount=None),
    ]
    with open(tmp_path / "clean.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, schemas.LINES.names)
        writer.writeheader()
        writer.writerows(row | {"line_total": f"{row['line_total']}.0"} for row in rows)
    assert (
        command("features", "--input", tmp_path / "clean.csv", "--output", tmp_path)
        == 0
    )
    products_df = OutputFolder(spark, tmp_path).read(stages.PRODUCTS)
    assert_tables_equal(products_df, features.product_features(make.lines(*rows)))


def test_plan_and_profile_commands(spark, finished, tmp_path):
    lead_times_path = tmp_path / "quotes.csv"
    lead_times_path.write_text(
        "product_code,valid_from,lead_time_days\n0100,2024-01-01,3\n"
    )
    flags = ("--input", finished.path(stages.CLEAN_LINES), "--output", tmp_path)
    flags += ("--segments", finished.path(stages.CLUSTERED_PRODUCTS))
    assert command("plan", *flags, "--lead-times", lead_times_path) == 0
    assert command("profile", *flags) == 0
    output = OutputFolder(spark, tmp_path)
    common_columns = schemas.PROFILES.names[:-2]
    assert output.read("action_plan").where("reorder_point > 0").count() == 21
    profile_dfs = (
        folder.read(stages.PROFILES).select(*common_columns)
        for folder in (output, finished)
    )
    assert_tables_equal(*profile_dfs)


def test_run_for_year_without_sales_clears_stale_charts(spark, log_folder, tmp_path):
    run = PipelineRun(log_folder, OutputFolder(spark, tmp_path), Settings(year=1999))
    run.output.write(
        "charts/pca_projection", make.products(make.make_product("earlier"))
    )
    run.start()
    assert (
        run.clustered_products().count()
        == run.output.read("charts/pca_projection").count()
        == 0
    )
    assert not run.output.is_complete("charts/k_curve")


def test_cleaning_empty_input_reports_zero_counts(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    assert stages.clean(make.make_text_lines_df(), output).count() == 0
    assert collect_tuples(output.read(stages.CLEANING_COUNTS)) == [(0,) * 7]


def test_failures_are_reported_and_preserve_existing_output(finished, tmp_path, caplog):
    output_dir = Path(finished.root.path)
    files_before = list_data_files(output_dir)
    with pytest.raises(ValueError, match="No log holds an item"):
        stages.parse(make.make_single_log_df("nothing"), finished)
    with pytest.raises(ValueError, match="Not enough distinct products"):
        stages.cluster(
            make.products(make.make_product("A")),
            finished,
            Settings(separate_excise=False),
        )
    assert (
        command(
            "report", "--input", output_dir / stages.PRODUCTS, "--output", output_dir
        )
        == 1
    )
    assert "lacks the columns cluster" in caplog.text
    assert list_data_files(output_dir) == files_before

    assert command("features", "--output", tmp_path) == 1
    assert "transactions is missing or unfinished" in caplog.text
    assert (
        command(
            "parse", "--logs", write_logs(tmp_path / "none", {}), "--output", tmp_path
        )
        == 1
    )
    assert "There is no log" in caplog.text


def test_stage_commands_accept_external_csv(spark, tmp_path):
    rows = [
        make.make_text_line(
            product_code=f"00{n}", line_total=f"{n}00.5", is_excise="yes"
        )
        for n in range(1, 5)
    ]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, schemas.LINES.names[3:], extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    flags = ("--output", tmp_path / "out", "--no-separate-excise", *FAST_FLAGS)
    assert command("clean", "--input", tmp_path / "raw.csv", *flags) == 0
    assert [command(stage, *flags) for stage in ("features", "cluster")] == [0, 0]
    clustered_df = OutputFolder(spark, tmp_path / "out").read(stages.CLUSTERED_PRODUCTS)
    assert_rows_equal(
        clustered_df.select(
            "product_code", "total_revenue", "is_excise", "segment_group"
        ),
        [(f"00{n}", n * 100 + 0.5, True, "all") for n in range(1, 5)],
    )


def test_scoring_training_products_reproduces_cluster_assignments(
    spark, finished, tmp_path
):
    products_path = finished.path(stages.PRODUCTS)
    model_path = finished.root.path
    assert (
        command(
            "score",
            "--model",
            model_path,
            "--input",
            products_path,
            "--output",
            tmp_path,
        )
        == 0
    )
    scored_df = OutputFolder(spark, tmp_path).read("scored_products")
    assert_tables_equal(
        scored_df.select(*schemas.CLUSTERED_PRODUCTS.names),
        finished.read(stages.CLUSTERED_PRODUCTS),
    )


def test_audit_query_merge_and_stream_commands(
    spark, finished, log_folder, data_dir, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    assert command("audit", "--logs", log_folder, "--output", tmp_path) == 0
    assert set(collect_tuples(output.read("unreconciled_receipts"), "status")) == {
        ("no_total",)
    }

    flags = ("--data", data_dir, "--output", tmp_path, "--year", 1800)
    assert command("query", "cleaning_report", *flags) == 0
    assert collect_tuples(output.read("result"), "rows_out") == [(0,)]

    assert (
        command(
            "merge", "features", "--logs", log_folder, "--output", tmp_path / "live"
        )
        == 0
    )
    assert_tables_equal(
        FeatureStore(LiveFolder(spark, tmp_path / "live")).read(),
        finished.read(stages.PRODUCTS),
    )

    assert (
        command(
            "stream", "parse", "--input", log_folder, "--output", tmp_path / "stream"
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "stream/items")),
        finished.read(stages.RAW_LINES),
    )


def make_receipt_log(day: int, *items: str) -> bytes:
    return make_log_bytes(header(stamp=f"{day:02d}-01-25/10:00:00"), *items)


INITIAL_LOAD = {
    "kept.TXT": make_receipt_log(
        1, item("1"), item("1"), item("2", "RIGHT"), item("6")
    ),
    "corrected.TXT": make_receipt_log(
        4, item("2", "WRONG **"), item("2", "WRONG **", units=2)
    ),
    "removed.TXT": make_receipt_log(20, item("3")),
    "emptied.TXT": make_receipt_log(2, item("4")),
}

# One (uploads, expected file changes) pair per merge.
MERGES = [
    (
        [
            make_upload(9, "corrected.TXT", 1, make_receipt_log(5, item("9"))),
            make_upload(2, "corrected.TXT", 2, None),
            *[
                make_upload(
                    3, "corrected.TXT", 2, make_receipt_log(6, item("2", "RIGHT"))
                )
            ]
            * 2,
            make_upload(4, "removed.TXT", 5, None),
            make_upload(5, "emptied.TXT", 1, b""),
            make_upload(6, "new.TXT", 1, make_receipt_log(7, item("5"))),
            make_upload(7, "kept.txt", 1, None),
        ],
        {
            "corrected.TXT": make_receipt_log(6, item("2", "RIGHT")),
            "removed.TXT": b"",
            "emptied.TXT": b"",
            "new.TXT": make_receipt_log(7, item("5")),
        },
    ),
    (
        [
            make_upload(10, "removed.TXT", 4, make_receipt_log(20, item("3"))),
            make_upload(11, "new.TXT", 2, make_receipt_log(7, item("1"))),
        ],
        {"new.TXT": make_receipt_log(7, item("1"))},
    ),
]


def rebuilt_features(files):
    return features.product_features(
        cleaning.clean_lines(parsing.parse_items(files), 2025)
    )


@pytest.mark.parametrize(
    "store, rebuild",
    [(ItemStore, parsing.parse_items), (FeatureStore, rebuilt_features)],
)
def test_incremental_merges_match_full_rebuild_after_failures_and_replays(
    spark, tmp_path, monkeypatch, store, rebuild
):
    def open_store():
        return store(LiveFolder(spark, tmp_path))

    def raise_connection_error(*_):
        raise ConnectionError

    open_store().load(make.make_log_files_df(INITIAL_LOAD))
    with pytest.raises(FileExistsError):
        open_store().load(make.make_log_files_df(INITIAL_LOAD))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_json", raise_connection_error)
        open_store().merge(make.table(MERGES[0][0], schemas.LOG_UPLOADS))
    assert_tables_equal(
        open_store().read(), rebuild(make.make_log_files_df(INITIAL_LOAD))
    )

    expected_logs = dict(INITIAL_LOAD)
    for uploads, changes in [*MERGES, (MERGES[0][0], {})]:
        open_store().merge(make.table(uploads, schemas.LOG_UPLOADS))
        expected_logs |= changes
        assert_tables_equal(
            open_store().read(), rebuild(make.make_log_files_df(expected_logs))
        )
