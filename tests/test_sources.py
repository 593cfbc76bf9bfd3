"""Tests for CSV round trips, log folders and live tables."""

import os
from datetime import datetime
from itertools import cycle, product

import pytest

from shelfspark import schemas
from shelfspark.operators import parsing
from shelfspark.sources import csv_tables, filesystem, logs
from shelfspark.sources.exports import OutputFolder, read_input
from shelfspark.sources.live_tables import LiveFolder, LiveTable
from tests.support.builders import line, lines
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples

# Synthetic strings that CSV writers and readers commonly corrupt.
EDGE_CASE_TEXTS = [
    " a ",
    "\t",
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "\0",
    "null",
]
EDGE_CASE_TEXTS += ["", "\ufeffÉ\u2028😀", "source_file", "x" * 70_000]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    generated_texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product(',"\\\n\r \t#\0É', repeat=n)
    ]
    timestamps = [datetime(2025, 3, 30, 2, 30, 0, 1), datetime.min, datetime.max, None]
    df = lines(
        *(
            line(source_file=text, product_name=text, transaction_datetime=timestamp)
            for text, timestamp in zip(
                [None, *EDGE_CASE_TEXTS, *generated_texts], cycle(timestamps)
            )
        )
    )
    path = str(tmp_path / "lines")
    csv_tables.write_csv(df, path)
    assert_tables_equal(
        csv_tables.read_csv(spark, path, schemas.LINES, keep_empty_text=True), df
    )


def test_csv_overwrites_previous_export_and_reads_empty_string_as_null(spark, tmp_path):
    path = str(tmp_path / "lines")
    csv_tables.write_csv(lines(*[line("old")] * 20), path)
    csv_tables.write_csv(lines(line("007", station="")), path)
    actual_df = csv_tables.read_csv(spark, path, schemas.LINES)
    assert collect_tuples(actual_df, "product_code", "station") == [("007", None)]


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_non_export_files_are_never_overwritten(spark, tmp_path, table_format):
    (tmp_path / "folder").mkdir()
    existing_files = [tmp_path / "file", tmp_path / "folder" / "notes.txt"]
    for name, path in zip(("file", "folder"), existing_files):
        path.write_text("keep")
        with pytest.raises(FileExistsError):
            OutputFolder(spark, tmp_path, table_format).write(name, lines(line()))
        assert path.read_text() == "keep"


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    path = str(tmp_path / "lines")
    csv_tables.write_csv(lines(line()).withColumnRenamed("station", "till"), path)
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_tables.read_csv(spark, path, schemas.LINES).collect()


@pytest.mark.parametrize("note", [b"x", b'"two ""quoted""\r\nlines"'])
def test_external_csv_allows_different_column_order_and_line_endings(
    spark, tmp_path, note
):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b"category,note,report_month,product_code\r\ntea,%b,2025-02-01,007\r\n" % note
    )
    actual_df = read_input(
        spark, str(path), schemas.MONTHLY_REPORTS, optional=["division"]
    )
    assert collect_tuples(actual_df) == [("007", datetime(2025, 2, 1).date(), "tea")]
    with pytest.raises(ValueError, match="lacks the columns division"):
        read_input(spark, str(path), schemas.MONTHLY_REPORTS)


@pytest.mark.parametrize(
    "texts, expected",
    [
        (
            ["5500.0", "1.2E7", "", "9007199254740993"],
            [5500, 12_000_000, None, 2**53 + 1],
        ),
        (["5500", "0.25"], [5500.0, 0.25]),
    ],
)
def test_amounts_are_read_as_integers_unless_any_is_fractional(
    spark, tmp_path, texts, expected
):
    path = tmp_path / "products.csv"
    path.write_text(
        "product_code,total_revenue\n" + "".join(f"007,{text}\n" for text in texts)
    )
    actual_df = read_input(
        spark, str(path), schemas.PRODUCTS, optional=schemas.PRODUCTS.names
    )
    assert repr([revenue for _, revenue in collect_tuples(actual_df)]) == repr(expected)


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_only_completed_exports_are_read(spark, tmp_path, table_format):
    output = OutputFolder(spark, tmp_path / "run [1]", table_format)
    output.write_all({"full": lines(line(station="")), "empty": lines()})
    lines(line()).write.csv(output.path("unfinished"))
    assert_tables_equal(output.read("full"), lines(line(station="")))
    assert_tables_equal(
        read_input(spark, output.path("empty"), schemas.TEXT_LINES), lines()
    )
    with pytest.raises(FileNotFoundError, match="missing or unfinished"):
        output.read("unfinished")


def test_reading_log_folder_preserves_file_names(spark, tmp_path):
    contents = {
        "01-1 (2).TXT": b"a",
        "100%+É.TXT": b"\xff",
        "empty 5%.TXT": b"",
        "a.txt": b"b",
        "year=2024/a.TXT": b"c",
        "_2-20250102.TXT": b"d",
        ".3.TXT": b"e",
        "_old/a.TXT": b"f",
        "year=2024/.note": b"g",
    }
    folder = tmp_path / "logs [2025]"
    for name, content in contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    assert_rows_equal(
        logs.read_all_files(spark, str(folder)).select("path", "content"),
        list(contents.items()),
    )
    logs_df = parsing.filter_log_files(
        logs.read_logs(spark, os.path.relpath(folder) + "/")
    )
    names = ("01-1 (2).TXT", "100%+É.TXT", "_2-20250102.TXT", ".3.TXT")
    assert_rows_equal(
        logs_df.select("path", "content"), [(name, contents[name]) for name in names]
    )
    with pytest.raises(FileNotFoundError):
        logs.read_logs(spark, str(tmp_path / "elsewhere"))


def test_oversized_hidden_logs_are_listed_in_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "MAX_HIDDEN_BYTES", 3)
    (tmp_path / "_2.TXT").write_bytes(b"four")
    with pytest.raises(ValueError, match="rename them: .*/_2.TXT"):
        logs.read_logs(spark, str(tmp_path))


SALES_TABLE = LiveTable("sales", schemas.LINES[1:2].add("units", "long"), ("station",))


def make_sales_df(spark, *rows):
    return spark.createDataFrame(list(rows), SALES_TABLE.schema).coalesce(1)


def test_upserts_insert_replace_and_delete_by_key(spark, tmp_path):
    folder = LiveFolder(spark, tmp_path)
    with folder.commit():
        folder.replace(
            SALES_TABLE,
            make_sales_df(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)),
        )
    with folder.commit():
        folder.upsert(
            SALES_TABLE,
            make_sales_df(spark, ("b", 5), ("b", 5), (None, 6), ("d", 7)),
            make_sales_df(spark, ("b", 0), ("c", 0)),
        )
    assert_rows_equal(
        LiveFolder(spark, tmp_path).read(SALES_TABLE),
        [("a", 1), ("a", 1), ("b", 5), ("b", 5), (None, 6), ("d", 7)],
    )


def test_failed_commit_is_rolled_back(spark, tmp_path):
    folder = LiveFolder(spark, tmp_path)
    with folder.commit():
        folder.replace(SALES_TABLE, make_sales_df(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), folder.commit():
        folder.replace(SALES_TABLE, make_sales_df(spark, ("a", 2)))
        raise KeyboardInterrupt
    for reader in (folder, LiveFolder(spark, tmp_path)):
        assert collect_tuples(reader.read(SALES_TABLE)) == [("a", 1)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = LiveFolder(spark, tmp_path)
    second_writer = LiveFolder(spark, tmp_path)
    with first_writer.commit():
        first_writer.replace(SALES_TABLE, make_sales_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError), second_writer.commit():
        second_writer.replace(SALES_TABLE, make_sales_df(spark, ("a", 2)))
    assert collect_tuples(LiveFolder(spark, tmp_path).read(SALES_TABLE)) == [("a", 1)]


def test_small_layers_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    loader = LiveFolder(spark, tmp_path)
    with loader.commit():
        loader.replace(
            SALES_TABLE,
            spark.range(50_000).selectExpr("STRING(id) AS station", "1L AS units"),
        )
    (base_layer,) = (tmp_path / "sales").iterdir()

    folder = LiveFolder(spark, tmp_path)
    for station_id in range(24):
        with folder.commit():
            folder.add(
                SALES_TABLE, make_sales_df(spark, (f"{station_id}", -1), ("new", 2))
            )
    current_df = folder.read(SALES_TABLE)
    assert tuple(current_df.selectExpr("count(*)", "max(units)").first()) == (
        50_000 - 24 + 1,
        48,
    )
    active_layers = {
        os.path.basename(os.path.dirname(file)) for file in current_df.inputFiles()
    }
    assert base_layer.name in active_layers and len(active_layers) <= 12
    assert len(list((tmp_path / "sales").iterdir())) < 20


def test_layers_from_previous_run_are_never_removed(spark, tmp_path):
    for n_commits in (1, 12):
        folder = LiveFolder(spark, tmp_path)
        for _ in range(n_commits):
            with folder.commit():
                folder.replace(SALES_TABLE, make_sales_df(spark, ("a", n_commits)))
        if n_commits == 1:
            (previous_layer,) = (tmp_path / "sales").iterdir()
    assert previous_layer.exists()
