"""Test the grid order similarity join against a brute-force comparison of all vector pairs."""

import math

import numpy as np
import pytest

from shelfspark.llm import embedding_dedup
from shelfspark.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import support
from tests.llm.support import make_embeddings_df, brute_force_components
from tests.support.compare import assert_rows_equal


def brute_force_dedup(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component = brute_force_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), root, root == n) for n, root in component.items()
    ]


@pytest.mark.parametrize(
    "width, group_col, block_rows", [(3, None, 25), (16, "label", 100), (4, None, 4096)]
)
def test_matches_brute_force(spark, width, group_col, block_rows):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(150, width))[np.maximum(rng.integers(-70, 150, 700), 0)]
    vectors = (centres + 0.13 * rng.normal(size=centres.shape)) * rng.uniform(
        1, 9, (700, 1)
    )
    vectors[::9] = vectors[1]
    labels = rng.integers(0, 3, 700)
    df = make_embeddings_df(
        spark, [(n, vectors[n].tolist(), int(labels[n])) for n in range(700)]
    )
    actual = find_near_duplicate_vectors(df, 0.98, group_col, block_rows=block_rows)
    assert_rows_equal(
        actual, brute_force_dedup(vectors, labels * bool(group_col), 0.98)
    )


def test_prunes_distant_block_and_leaf_pairs(spark):
    points_df = spark.range(300).selectExpr(
        "id AS block", "0L AS space", "array(id / 1) AS place"
    )
    neighbours = [
        (low, high) for low in range(300) for high in (low, low + 1) if high < 300
    ]
    assert_rows_equal(
        embedding_dedup.find_candidate_block_pairs(points_df, 300, 1, reach=1.5),
        neighbours,
    )

    all_rows = slice(0, 4096)
    leaf_pairs = embedding_dedup.iter_candidate_leaf_pairs(
        np.arange(4096.0)[:, None], all_rows, all_rows, reach=1
    )
    assert len(list(leaf_pairs)) == 31


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    singletons = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
    ]
    duplicates = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300] * 2, 0),
    ]
    df = make_embeddings_df(spark, [*singletons, *duplicates, (None, [1.0, 1.0], 0)])
    actual = find_near_duplicate_vectors(
        support.with_conflicting_columns(df), group_col="label"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    assert_rows_equal(
        actual, [*expected, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            make_embeddings_df(spark, []), group_col="label"
        ).collect()
        == []
    )
