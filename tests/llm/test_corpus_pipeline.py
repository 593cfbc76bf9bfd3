"""Test the output of each corpus pipeline stage. The documents and password are synthetic."""

import pytest

import corpus_pipeline
from shelfspark import runtime
from tests.llm import support
from tests.llm.support import collect_by_id, validate_and_count_sequences, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text(99, 12)
TEXTS = {
    **{doc_id: f"{generate_text(doc_id, 150)}\n{FOOTER}" for doc_id in range(6)},
    -1: FOOTER,
    10: generate_text(0, 150) + " bato",
    11: f"{generate_text(11, 40)} password=hunter22 {generate_text(12, 40)}",
    12: generate_text(13, 40_000),
    20: None,
    21: "",
    22: "12345 !!!",
    23: "日本語の文章",
}


def run_corpus_pipeline(spark, rows, work_dir):
    docs = support.with_conflicting_columns(
        runtime.create_small_dataframe(spark, rows, SCHEMA)
    )
    docs.write.parquet(str(work_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(work_dir), str(work_dir))
    stage_names = (name for name, _ in corpus_pipeline.STAGES)
    return {
        name: spark.read.parquet(f"{work_dir}/{name}.parquet") for name in stage_names
    }


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    rows = [(n, text, "aa" if n < 11 else None, None, 0) for n, text in TEXTS.items()]
    rows += [rows[1], (None, generate_text(14, 50), "aa", "web", None)]
    return run_corpus_pipeline(spark, rows, tmp_path_factory.mktemp("corpus"))


def test_cleaning_stages_return_document_schema(after):
    *cleaned_dfs, _ = after.values()
    assert {df.schema.simpleString() for df in cleaned_dfs} == {
        "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
    }


def test_language_id_drops_unknown_languages_and_fills_missing_labels(after):
    rows = collect_by_id(after["language_id"])
    assert set(rows) == {*range(-1, 6), 10, 11, 12, None} and rows[11].lang == "aa"


def test_line_dedup_keeps_footer_only_in_last_document(after):
    rows = collect_by_id(after["line_dedup"])
    assert [doc_id for doc_id, row in rows.items() if FOOTER in row.text] == [
        5
    ] and -1 not in rows
    assert all(row.n_chars == len(row.text) for row in rows.values())


def test_jaccard_join_keeps_one_row_per_duplicate_group(after):
    ids = [row.doc_id for row in after["jaccard_join"].collect()]
    assert sorted(ids, key=str) == sorted([*range(6), 11, 12, None], key=str)


def test_secret_scan_redacts_only_the_secret(after):
    original = collect_by_id(after["jaccard_join"])
    redacted = collect_by_id(after["secret_scan"])
    assert [doc_id for doc_id in original if redacted[doc_id] != original[doc_id]] == [
        11
    ]
    assert redacted[11].text == TEXTS[11].replace("password=hunter22", "[SECRET]")


def test_packing_includes_all_remaining_documents(after):
    chunks = after["best_fit_packing"].collect()
    assert {chunk.doc_id for chunk in chunks} == set(
        collect_by_id(after["secret_scan"])
    )
    assert validate_and_count_sequences(chunks, 4096) > 1


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert [df.count() for df in run_corpus_pipeline(spark, [], tmp_path).values()] == [
        0
    ] * 5
