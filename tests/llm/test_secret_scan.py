"""Test regex and Markov model secret detection, and redaction. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import secret_scan
from tests.llm import support
from tests.llm.support import collect_by_id, documents, pattern_spans, generate_text

HEX = "0f1e2d3c4b5a69788796a5b4"
NON_SECRET_TEXT = """
    internationalization Donaudampfschifffahrt anticonstitutionnellement getElementsByTagName
    ArrayIndexOutOfBoundsException DEFAULT_RETRY_BACKOFF_MILLIS calculate_monthly_invoice_total
    src/main/resources/templates state-of-the-art-equipment 2024-01-15-weekly-report
    XMLHttpRequestUpload COUNTERREVOLUTIONARIES ---------------------- 4000-1234-5678-9010
""".split()


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [None, *(generate_text(seed, 50) for seed in range(20))])
    samples = secret_scan.build_training_samples(support.with_conflicting_columns(docs))
    return secret_scan.fit_markov_model(samples)


def collect_secret_spans(spark, model, texts):
    rows = collect_by_id(secret_scan.find_secrets(documents(spark, texts), model))
    return [list(map(tuple, rows[doc_id].secrets)) for doc_id in range(len(texts))]


def test_pattern_spans_match_reference_regexes(spark, model):
    parts = [
        "password",
        "TOKEN",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
    ]
    parts += [
        "AKIA",
        "ABCDEFGH",
        "12345678",
        HEX,
        "abc",
        "x.y",
        "é",
        "token=a",
        "\n",
        "🦜",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    actual = collect_secret_spans(spark, model, texts)
    actual = [[span for span in spans if span[0] != "random"] for spans in actual]
    assert actual == list(map(pattern_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_random_keys_and_ignores_non_secrets(spark, model):
    rng, digits = random.Random(1), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + digits,
        "abcdef" + digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=23)) for alphabet in alphabets * 100]
    actual = collect_secret_spans(
        spark, model, [f"use {token} here" for token in keys + NON_SECRET_TEXT]
    )
    assert actual[: len(keys)].count([("random", 4, 27)]) >= 0.95 * len(keys)
    assert [
        token for token, spans in zip(NON_SECRET_TEXT, actual[len(keys) :]) if spans
    ] == []


def test_markov_model_learns_from_training_labels(spark):
    rows = [
        ("ab" * 20, True),
        ("aabb" * 10, False),
        (None, True),
        ("", False),
        ("ba" * 9, None),
    ]
    samples = runtime.create_small_dataframe(
        spark, rows, "sample string, is_secret boolean"
    )
    model = secret_scan.fit_markov_model(samples)
    assert collect_secret_spans(spark, model, ["ab" * 10, "aabb" * 5]) == [
        [("random", 0, 20)],
        [],
    ]
    assert set(secret_scan.fit_markov_model(samples.limit(0)).log_ratios) == {0}


def test_training_samples_use_one_text_per_doc_id(spark):
    docs = documents(spark, ["apple", "cherry", None, "banana"], ids=[7] * 4)
    samples = secret_scan.build_training_samples(docs, max_documents=1, n_generated=0)
    assert samples.collect() == [("cherry", False)]


def test_redaction_merges_overlapping_spans_and_handles_long_text(spark, model):
    texts = [
        f'🦜 token = "{HEX}" and {HEX}',
        "nothing here",
        None,
        "",
        f"{HEX}\ufeff" * 20_000,
    ]
    scanned_df = secret_scan.find_secrets(documents(spark, texts), model)
    rows = collect_by_id(
        scanned_df.select("doc_id", secret_scan.redact(F.col("text"), F.col("secrets")))
    )
    expected = [
        '🦜 [SECRET]" and [SECRET]',
        "nothing here",
        None,
        "",
        "[SECRET]\ufeff" * 20_000,
    ]
    assert [rows[doc_id][1] for doc_id in range(5)] == expected


def test_handles_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, model
):
    docs = support.with_conflicting_columns(
        documents(spark, [None, "", HEX, HEX], [None, 1, 2, 2])
    )
    scanned_df = secret_scan.find_secrets(docs.withColumn("secrets", F.lit(0)), model)
    rows = scanned_df.collect()
    support.assert_conflicting_columns_preserved(rows)
    assert sorted(len(row.secrets) for row in rows) == [0, 0, 1, 1]
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    assert secret_scan.find_secrets(docs.limit(0), model).collect() == []
