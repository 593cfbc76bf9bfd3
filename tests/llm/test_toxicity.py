"""Tests for lexicon matching, text normalisation and fitting. All insults are synthetic test data."""

import math
import random

import pytest

from shelfspark import runtime
from shelfspark.llm import toxicity
from tests.llm import support
from tests.llm.support import collect_by_id, documents, generate_text


def collect_lexicon_hits(spark, texts, lexicon=toxicity.SEED_LEXICON):
    scored = collect_by_id(toxicity.score_toxicity(documents(spark, texts), lexicon))
    return [scored[doc_id].hits for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1D10T", "idiot"),
        ("іdiоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200biot", "idiot"),
        ("id!ot!!!", "idiot"),
        ("$tup1d", "stupid"),
        ("a$$hole", "asshole"),
        ("tr@sh$$$", "trash"),
        ("1oser", "loser"),
        ("@idiot", "idiot"),
    ],
)
def test_normalises_obfuscated_words(disguised, plain):
    assert toxicity.normalise_texts([disguised]) == toxicity.normalise_texts([plain])


def test_normalisation_keeps_numbers_and_accented_words_distinct():
    assert len(set(toxicity.normalise_texts(["455", "ass", "côte", "cote"]))) == 4


def test_matches_only_whole_words_outside_exception_phrases(spark):
    texts = [
        "idiot idiot,IDIOT",
        "idiotic oxymoron",
        "the trash can",
        "trash, Trash\ncan, trash",
    ]
    assert collect_lexicon_hits(spark, texts) == [{"idiot": 3}, {}, {}, {"trash": 2}]


def test_phrases_can_overlap_and_exceptions_suppress_only_contained_matches(spark):
    lexicon = toxicity.Lexicon(
        {"shut up": 3.0, "up yours": 5.0}, ["shut up shop", "never shut up"]
    )
    texts = ["shut up yours", "they shut up shop", "never shut up yours"]
    assert collect_lexicon_hits(spark, texts, lexicon) == [
        {"shut up": 1, "up yours": 1},
        {},
        {"up yours": 1},
    ]


def test_score_is_length_normalised_and_covers_full_text(spark):
    texts = ["you idiot", generate_text(0, 200_000) + " idiot"]
    short, long = (
        collect_by_id(toxicity.score_toxicity(documents(spark, texts)))[n]
        for n in (0, 1)
    )
    assert short.score == pytest.approx(1 / (1 + math.exp(4 - 10 / math.sqrt(1.02))))
    assert long.hits == {"idiot": 1} and long.n_words == 200_001 and long.score < 0.03


def test_handles_edge_case_inputs_and_conflicting_columns(spark):
    docs = documents(spark, [None, "", " \n", "moron", "moron"], ids=[1, 2, None, 4, 4])
    rows = toxicity.score_toxicity(support.with_conflicting_columns(docs)).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert sorted(round(row.score, 3) for row in rows) == [0.018] * 3 + [0.997] * 2
    assert toxicity.score_toxicity(docs.limit(0)).count() == 0
    assert collect_lexicon_hits(spark, ["idiot"], toxicity.Lexicon({}, ())) == [{}]


def test_fit_lexicon_learns_new_insults_without_overfitting_near_duplicates(spark):
    insults = ["zorblat", "quuxface", "wibwob", "fnordhead"]
    rng = random.Random(0)
    toxic_flags = [doc_id % 5 == 0 for doc_id in range(400)]
    texts = [
        " ".join([generate_text(doc_id, 80), *rng.choices(insults, k=3 * is_toxic)])
        for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    near_duplicates = [f"{texts[0]} heliotrope {'x' * n}" for n in range(60)]
    labels = [
        *enumerate(map(int, toxic_flags[:300])),
        *((400 + n, 1) for n in range(60)),
    ]
    labels = runtime.create_small_dataframe(
        spark, [*labels, (301, None), (None, 1)], "doc_id long, toxic int"
    )
    lexicon = toxicity.fit_lexicon(documents(spark, texts + near_duplicates), labels)

    holdout_df = documents(spark, [*texts[300:], "a heliotrope"])
    scored = collect_by_id(toxicity.score_toxicity(holdout_df, lexicon))
    assert [scored[doc_id].score >= 0.5 for doc_id in range(101)] == [
        *toxic_flags[300:],
        False,
    ]


def test_fit_lexicon_deduplicates_by_doc_id(spark):
    toxic_texts = [
        f"{generate_text(seed, 9)} zorblat {generate_text(-seed, 9)}"
        for seed in range(1, 200)
    ]
    clean_texts = [generate_text(seed, 20) for seed in range(200, 230)]
    label_rows = [(0, 1), *((doc_id, 0) for doc_id in range(1, 31))]
    labels = runtime.create_small_dataframe(spark, label_rows, "doc_id long, toxic int")
    duplicate_ids_df = documents(
        spark, toxic_texts + clean_texts, [0] * len(toxic_texts) + list(range(1, 31))
    )
    unique_ids_df = documents(spark, [max(toxic_texts), *clean_texts])
    assert toxicity.fit_lexicon(duplicate_ids_df, labels) == toxicity.fit_lexicon(
        unique_ids_df, labels
    )


def test_fit_lexicon_returns_seed_lexicon_without_labels(spark):
    labels = runtime.create_small_dataframe(spark, [], "doc_id long, toxic int")
    assert toxicity.fit_lexicon(documents(spark, []), labels) == toxicity.SEED_LEXICON
