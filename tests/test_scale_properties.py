"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
import uuid
from types import SimpleNamespace

import pytest

from shelfspark import runtime, schemas
from shelfspark.operators import cleaning, features, log_audit, parsing
from shelfspark.plans import product_state
from shelfspark.plans.incremental import FeatureStore
from shelfspark.queries import merchandising, products, stored_segments
from shelfspark.sources.live_tables import LiveFolder
from shelfspark.sources.tables import read_table
from tests.support.builders import (
    make_log_files_df,
    header,
    item,
    line,
    lines,
    make_log_bytes,
    table,
    make_upload,
)
from tests.support.compare import assert_rows_equal, collect_tuples


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        parsing.parse_items,
        log_audit.classify_lines,
        log_audit.skipped_lines,
        log_audit.reconcile_totals,
    ],
)
def test_large_folders_are_parsed_without_shuffle(
    spark, data_dir, plan, monkeypatch, job
):
    monkeypatch.setattr(runtime, "leaves_cores_idle", lambda df: False)
    plan_text = plan(job(read_table(spark, data_dir, "receipt_logs")))
    assert (
        count_plan_nodes(plan_text, "Exchange")
        == count_plan_nodes(plan_text, "Sort")
        == 0
    )
    assert count_plan_nodes(plan_text, "ArrowEvalPython") == 1
    assert "StringEndsWith(path,.TXT)" in plan_text and "modified_at" not in plan_text


def test_cleaning_shuffles_once_and_parses_each_value_once(spark, data_dir, plan):
    plan_text = plan(
        cleaning.clean_lines(read_table(spark, data_dir, "raw_lines"), 2025)
    )
    assert count_plan_nodes(plan_text, "Exchange") == 1
    assert plan_text.count("regexp_extract(quantity") == 1


def test_features_use_two_pruned_scans_and_no_window_or_python_udf(
    spark, data_dir, plan
):
    sales_df = read_table(spark, data_dir, "pos_lines")
    ledger_plan = plan(features.build_monthly_ledger(sales_df))
    features_plan = plan(features.product_features(sales_df))
    assert (
        count_plan_nodes(ledger_plan, "Scan parquet"),
        count_plan_nodes(features_plan, "Scan parquet"),
    ) == (2, 0)
    assert not re.search(
        "Window|Python|source_file|unit_price|InMemoryTable",
        ledger_plan + features_plan,
    )


def test_file_inventory_decodes_each_file_once(spark, data_dir, plan):
    plan_text = plan(
        log_audit.file_inventory(read_table(spark, data_dir, "receipt_logs"))
    )
    assert count_plan_nodes(plan_text, "ArrowEvalPython") == 1


def test_month_end_partition_count_scales_with_input_size(
    spark, tmp_path, plan, monkeypatch
):
    monkeypatch.setattr(runtime, "parallelism", lambda df: 1)
    sales_df = lines(line(), line(receipt="r2")).coalesce(1)
    folder = tmp_path / "lines"
    for n_files in (1, 2, 3):
        sales_df.write.mode("append").parquet(str(folder))
        max_file_bytes = max(path.stat().st_size for path in folder.glob("*.parquet"))
        monkeypatch.setattr(features, "_STORED_BYTES_PER_TASK", max_file_bytes)
        month_end_df = features.month_end_features(spark.read.parquet(str(folder)))
        repartition_pattern = rf"hashpartitioning\(product_code#\d+, transaction_uid#\d+, {n_files}\), REPART"
        assert n_files == 1 or re.search(repartition_pattern, plan(month_end_df))
    assert collect_tuples(month_end_df, "total_quantity_sold", "transaction_count") == [
        (6, 2)
    ]


def count_input_rows(spark, action) -> int:
    """Run ``action`` and return the total number of input records read by its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := uuid.uuid4().hex, "counting the rows read")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_single_line_on_new_day_avoids_full_state_scan_and_rewrite(spark, tmp_path):
    history_df = spark.range(240_000).selectExpr(
        "STRING(id % 20000) AS product_code",
        "'NAME' AS product_name",
        "STRING(id) AS transaction_uid",
        "make_timestamp_ntz(2025, INT(1 + id DIV 20000), 1, 8, 0, 0) AS transaction_datetime",
        *(
            "1L AS quantity",
            "9L AS line_total",
            "0L AS line_discount",
            "false AS is_excise",
        ),
    )
    folder = LiveFolder(spark, tmp_path)
    new_sales_df = lines(line("7", time="2025-12-31 08:00:00"))

    def commit_sales(sales_df):
        with folder.commit():
            product_state.update_products(folder, features.build_ledger(sales_df))

    commit_sales(history_df)
    assert (
        0 < count_input_rows(spark, lambda: commit_sales(new_sales_df)) < 0.05 * 240_000
    )
    (latest_layer,) = (tmp_path / "product_features").glob("layer-1-*")
    assert set(
        collect_tuples(spark.read.parquet(str(latest_layer)), "product_code")
    ) == {("7",)}
    stored_df = product_state.read_stored_products(folder).filter(
        "product_code IN ('7', '8')"
    )
    assert_rows_equal(
        stored_df.select("product_code", "recency_days", "sales_frequency_per_day"),
        [("7", 0, 1.0), ("8", 30, 12 / 13)],
    )


def test_merging_single_upload_avoids_full_state_scan(spark, tmp_path):
    def make_daily_log(day: int, codes: range) -> bytes:
        return make_log_bytes(
            header(stamp=f"{day:02d}-01-25/10:00:00"), *(item(f"{n}") for n in codes)
        )

    logs = {
        f"1-202501{day:02d}.TXT": make_daily_log(day, range(3_000))
        for day in range(1, 31)
    }
    store = FeatureStore(LiveFolder(spark, tmp_path))
    store.load(
        make_log_files_df(logs | {"1-20250131.TXT": make_daily_log(31, range(2))})
    )
    correction_df = table(
        [make_upload(1, "1-20250131.TXT", 1, make_daily_log(31, range(1)))],
        schemas.LOG_UPLOADS,
    )
    assert (
        0
        < count_input_rows(spark, lambda: store.merge(correction_df))
        < 0.1 * 2 * 90_000
    )
    actual_df = (
        store.read()
        .filter("product_code IN ('0', '1')")
        .select("active_days", "recency_days")
    )
    assert_rows_equal(actual_df, [(31, 0), (30, 1)])


def test_preview_stops_parsing_once_row_limit_is_reached(spark, monkeypatch):
    contents = {
        f"{n:03d}.TXT": make_log_bytes(header(), item()) if n > 8 else b""
        for n in range(300)
    }
    original_parser = parsing.located_items
    batch_sizes = []
    monkeypatch.setattr(
        log_audit,
        "located_items",
        lambda logs_df: batch_sizes.append(logs_df.count()) or original_parser(logs_df),
    )
    preview_rows = collect_tuples(
        log_audit.get_first_items(make_log_files_df(contents)), "row_no", "source_file"
    )
    assert preview_rows == [
        (n, f"{8 + n:03d}.TXT") for n in range(1, 6)
    ] and batch_sizes == [5, 80]


def test_year_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    plan_text = plan(
        read_table(spark, data_dir, "pos_lines").filter(cleaning.in_year_expr(2025))
    )
    assert "GreaterThanOrEqual(transaction_datetime,2025-01-01" in plan_text


def test_limits_apply_before_shuffle(spark, data_dir, plan):
    assert "TakeOrderedAndProject" in plan(products.top_by_revenue(spark, data_dir))
    assert "row_number(), 5, Partial" in plan(
        stored_segments.segment_exemplars(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        products.scale_features,
        products.log_histograms,
        stored_segments.segment_migration,
        merchandising.product_seasonality,
        merchandising.daily_demand_stats,
    ],
)
def test_global_aggregates_are_applied_without_cross_join(spark, data_dir, plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan(query(spark, data_dir))
    )


def make_fake_session(master: str, configured_dir: str | None):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    assert (
        runtime.get_checkpoint_root(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_checkpoint_root(make_fake_session(master, None))
