"""Test tiled top-k search against a brute-force sort of all scores."""

import math

import numpy as np
import pytest

from shelfspark.llm import top_k
from tests.llm import support
from tests.llm.support import make_embeddings_df
from tests.support.compare import assert_rows_equal


def brute_force_top_k(vectors, query_ids, k, exclude_self=True):
    for query_id in query_ids:
        candidate_ids = [
            i for i in range(len(vectors)) if i != query_id or not exclude_self
        ]
        ranked = sorted(
            (-(vectors[query_id] @ vectors[i]).item(), i) for i in candidate_ids
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def table(spark, vectors, element_type):
    return make_embeddings_df(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        element_type,
    )


@pytest.mark.parametrize("tile", [4, 4096])
def test_multilevel_shard_merge_handles_tied_scores(spark, monkeypatch, tile):
    monkeypatch.setattr(top_k, "_TILE_CANDIDATES", tile)
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 4))
    vectors[::3] = vectors[0]
    df = table(spark, vectors, "int")
    actual = top_k.search(
        df.filter("vec_id % 4 = 0"), df, 7, block_bytes=2_000, fan_in=2
    )
    assert_rows_equal(actual, list(brute_force_top_k(vectors, range(0, 300, 4), 7)))


def test_handles_double_vectors_and_fewer_than_k_candidates(spark):
    vectors = np.random.default_rng(1).normal(size=(12, 5))
    df = support.with_conflicting_columns(table(spark, vectors, "double"))
    actual = top_k.search(df, df, 20, exclude_self=False)
    assert_rows_equal(
        actual, list(brute_force_top_k(vectors, range(12), 20, exclude_self=False))
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    df = table(spark, vectors, "long")
    assert_rows_equal(
        top_k.search(df, df, 2), list(brute_force_top_k(vectors, range(3), 2))
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    embeddings = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    embeddings += [
        (None, [9.0, 9.0], 0),
        (3, [1.0, 1.0, 1.0], 0),
        (1, [1.0, 2.0], None),
    ]
    embeddings = make_embeddings_df(
        spark, [*embeddings, (2, [0.0, 0.0], 0), (2, [0.0, 0.0], 0)]
    )
    assert_rows_equal(
        top_k.search(embeddings, embeddings, 5), [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    )
    assert top_k.search(embeddings.limit(0), embeddings, 5).collect() == []
    assert top_k.search(embeddings, embeddings.limit(0), 5).collect() == []
