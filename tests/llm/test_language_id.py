"""Test the string kernel and the language classifier, using synthetic languages."""

import math
import re

import numpy as np
import pytest

from shelfspark import runtime
from shelfspark.llm import language_id
from tests.llm import support
from tests.llm.support import collect_by_id, documents, generate_text

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "ti", "lo", "mu", "ne", "sa"),
    "bb": ("ak", "it", "ol", "um", "en", "as"),
    "cc": ("ка", "ти", "ло", "му", "не"),
}


def make_corpus(ids):
    """Generate an imbalanced labelled corpus with ``aa`` as the majority language."""
    labels = (("bb", "cc")[doc_id % 2] if doc_id % 10 < 2 else "aa" for doc_id in ids)
    return [
        (n, generate_text(n, 5 + n % 60, SYLLABLES[label]), label)
        for n, label in zip(ids, labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "aa"),
        (901, "123", "dd"),
        (902, "kati", None),
        (None, "kati", "ee"),
    ]
    docs = runtime.create_small_dataframe(
        spark, [*make_corpus(range(600)), *make_corpus(range(5)), *edge_cases], SCHEMA
    )
    return language_id.fit_language_model(
        support.with_conflicting_columns(docs), 50, n_landmarks=30
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    def char_ngrams(text):
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        spans = ((a, a + n) for n in (1, 2, 3, 4) for a in range(len(padded) - n + 1))
        return {padded[start:end] for start, end in spans} - {" "}

    texts = ["The cat, the hat!", "that  CAT", "Größe 12 größer", "a"]
    sets = list(map(char_ngrams, texts))
    features = language_id.extract_ngrams(texts)
    expected = [[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets] for a in sets]
    assert np.allclose(language_id.compute_kernel(features, features), expected)


def test_predicts_language_of_held_out_documents(spark, model):
    docs = runtime.create_small_dataframe(
        spark, make_corpus(range(1_000, 1_300)), SCHEMA
    )
    rows = language_id.identify_language(docs, model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [None, "", "12 + 3 = 15!", "\u0301", "日本語", "KATI LOMU", "KATI LOMU"]
    docs = support.with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, None, None])
    )
    rows = language_id.identify_language(docs, model).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert sorted(row.doc_id for row in rows if row.lang_pred == "und") == [0, 1, 2, 3]
    assert [row.lang_pred for row in rows if row.score > 0] == ["aa", "aa"]


def test_long_text_is_not_truncated(spark, model):
    docs = documents(
        spark, ["1234567 " * 300_000 + generate_text(0, 30, SYLLABLES["bb"])]
    )
    assert (
        collect_by_id(language_id.identify_language(docs, model))[0].lang_pred == "bb"
    )


def test_predicts_dominant_language_despite_foreign_quotation(spark, model):
    body = generate_text(1, 400, SYLLABLES["aa"])
    quote = generate_text(2, 100, SYLLABLES["cc"])
    row = language_id.identify_language(
        documents(spark, [f"{body} {quote} {body}"]), model
    ).first()
    assert row.lang_pred == "aa" and row.score > 0.8


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = runtime.create_small_dataframe(spark, [], SCHEMA)
    model = language_id.fit_language_model(empty_df)
    (row,) = language_id.identify_language(documents(spark, ["kati"]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert language_id.identify_language(empty_df, model).collect() == []
