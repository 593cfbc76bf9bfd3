"""Test the array utilities and connected components shared by several operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark import runtime
from shelfspark.llm import arrays, frames
from shelfspark.llm.components import connected_components, build_spanning_edges
from tests.llm.support import brute_force_components


def make_incidence(dense):
    return arrays.IncidenceMatrix(
        np.nonzero(dense)[1], arrays.lengths_to_offsets(dense.sum(axis=1))
    )


def test_sparse_product_matches_dense_for_rare_and_common_columns():
    rng = np.random.default_rng(0)
    density = rng.random(3_000) ** 2
    left = rng.random((40, 3_000)) < density
    right = rng.random((70, 3_000)) < density
    weights = rng.integers(1, 9, 3_000)
    actual = arrays.compute_overlaps(
        make_incidence(left), make_incidence(right), weights[np.nonzero(left)[1]]
    )
    assert (actual == (left * weights) @ right.T).all()


def test_slice_batches_limits_size_without_splitting_oversized_rows():
    texts = ["ab", None, "x" * 50, "", "cd", "ef", "g"]
    batches = [pa.record_batch({"text": texts})]
    slices = [column.to_pylist() for (column,) in arrays.slice_batches(batches, 4)]
    assert slices == [["ab", None], ["x" * 50], ["", "cd", "ef"], ["g"]]


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    def decode_texts(slices):
        yield from ([texts.to_pylist()] for (texts,) in slices)

    # The middle byte is intentionally invalid UTF-8.
    df = spark.sql("SELECT STRING(X'61FF62') AS text")
    actual = frames.with_arrow_columns(
        df, [frames.sanitise_text("text")], decode_texts, "text string"
    )
    assert actual.first().text == "a\ufffdb"


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    nodes, roots = build_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T, 30)
    expected = {
        a: b for a, b in brute_force_components(range(30), edges).items() if a != b
    }
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected


def collect_components(spark, edges):
    edges_df = runtime.create_small_dataframe(spark, edges, "left long, right long")
    return dict(connected_components(edges_df).collect())


def test_connected_components_on_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 100),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert collect_components(spark, edges) == {
        a: b for a, b in expected.items() if a != b
    }


def test_connected_components_with_broadcast_disabled(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    assert collect_components(spark, [(3, 2), (2, 1), (9, 8)]) == {2: 1, 3: 1, 9: 8}
