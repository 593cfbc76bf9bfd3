"""Test the block-matrix Jaccard join against a brute-force comparison of all shingle sets."""

import random

import pytest

from shelfspark.llm import jaccard_join
from shelfspark.llm.jaccard_join import (
    JaccardSettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm import support
from tests.llm.support import (
    documents,
    brute_force_jaccard_pairs,
    generate_text,
    shingles,
    brute_force_components,
)
from tests.support.compare import assert_rows_equal


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Generate near-threshold clusters, chained overlaps, exact duplicates and boilerplate."""
    rng = random.Random(0)
    boilerplate = generate_text(1_000, 50)
    chain = generate_text(1_001, 300).split()
    cluster_seeds = [0, 0, *range(4)] * 40
    texts = [
        apply_random_edits(generate_text(seed, 70), rng.randrange(4), rng)
        for seed in cluster_seeds
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(30))}"
        for seed in range(100, 200)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(5, 0.8, 8, 500),
        JaccardSettings(2, 0.9, 25, 20_000),
    ],
    ids=["one block", "many blocks", "other similarity"],
)
def test_groups_match_brute_force(spark, settings):
    texts = make_near_duplicate_corpus()
    sets = {
        doc_id: shingles(text, settings.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    component = brute_force_components(
        sets, brute_force_jaccard_pairs(sets, round(100 * settings.threshold))
    )
    actual = find_near_duplicate_groups(documents(spark, texts), settings)
    assert_rows_equal(
        actual, [(doc_id, len(sets[doc_id]), component[doc_id]) for doc_id in sets]
    )


def test_pairs_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    sets = list(map(shingles, texts))
    distinct = {doc_id: s for doc_id, s in enumerate(sets) if sets.index(s) == doc_id}
    pairs, members = find_similar_pairs(
        documents(spark, texts), JaccardSettings(block_rows=30)
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in brute_force_jaccard_pairs(distinct)
    )
    assert_rows_equal(
        pairs, [(a, b, n, n / len(sets[a] | sets[b])) for a, b, n in overlaps]
    )
    assert_rows_equal(
        members, [(doc_id, len(s), sets.index(s)) for doc_id, s in enumerate(sets)]
    )


def test_tile_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    original_multiply = jaccard_join._multiply
    tile_counts = []

    def multiply_spy(blocks, block_pairs, *args, **kwargs):
        tile_counts.append(block_pairs.select("block", "partner").distinct().count())
        return original_multiply(blocks, block_pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    docs = documents(spark, [f"{generate_text(0, 60)} ending{i}" for i in range(2_000)])
    actual = find_near_duplicate_groups(docs, JaccardSettings(block_rows=50))
    assert {row.component_id for row in actual.collect()} == {0} and sum(
        tile_counts
    ) < 40


def test_handles_edge_case_rows_long_texts_and_pair_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = " ".join(map(str, range(700_000)))
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (-4, "A  b"),
    ]
    rows += [(5, " ".join(words)), (6, " ".join(words[:12])), (7, " ".join(words[3:]))]
    rows += [(8, long_text), (9, f"{long_text} more"), (10, "a b"), (10, "c d")]
    ids, texts = zip(*rows)
    actual = find_near_duplicate_groups(
        support.with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, -4),
        (-4, 1, -4),
        (5, 10, 5),
        (6, 8, 5),
    ]
    assert_rows_equal(
        actual, [*expected, (7, 7, 7), (8, 699_996, 8), (9, 699_997, 8), (10, 1, 10)]
    )


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_handles_input_without_similar_pairs(spark, texts):
    expected = [(0, len(shingles(text)), 0) for text in texts]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, texts)), expected)
