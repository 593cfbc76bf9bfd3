"""Exact near-duplicate detection for embeddings by epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
as do their projections onto the leading principal axes. Vectors are sorted by their cell in a grid
of that width. Ranges of the sorted sequence are then joined recursively: a pair of ranges is pruned
if their bounding boxes are more than epsilon apart, and split otherwise. Spark runs the recursion
down to block pairs, and each task continues it down to small matrix products.

Pruning depends on how much variance the leading axes explain. For uniformly distributed
high-dimensional vectors, most pairs within a group are still compared, in evenly sized tasks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames
from shelfspark.llm.components import connected_components, build_spanning_edges
from shelfspark.operators.ranking import with_running_totals

_FAN_OUT = 16
_LEAF_ROWS = 256
# Fit the axes on at most this many leading dimensions. Any orthonormal axes give the same matches.
_MAX_FITTED_WIDTH = 1024
# Added to the squared epsilon so that rounding errors never prune a matching pair.
_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = None,
    n_axes: int = 12,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each vector.

    Two vectors match if their double-precision cosine similarity is at least ``threshold`` and they
    have the same dimension and, if given, the same non-null ``group_col``. Each connected component
    keeps the vector with its smallest id. Identical vectors always match and are compared only once.

    Vectors that are null, empty, zero or contain a null or non-finite element never match.
    Ids must be integers. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the maximum row. ``n_axes`` and ``block_rows`` only affect performance.
    """
    if not -1 <= threshold <= 1 or min(n_axes, block_rows) < 1:
        raise ValueError(
            "Expected a cosine as threshold, and at least one axis and row per block."
        )
    group = F.col(group_col) if group_col else F.lit(0)
    selected = df.select(F.col(id_col).cast("long"), group, vector_col)
    vector = F.col("vector")
    is_valid = frames.is_finite_vector(vector) & F.exists(
        vector, lambda value: value != 0
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "group", vector).alias(seed) for seed in "ab")
    )
    vectors = frames.deduplicate_by_id(
        selected.toDF("id", "group", "vector").dropna(subset="id")
    )
    vectors = vectors.withColumn(
        "digest", F.when(is_valid & F.col("group").isNotNull(), digest)
    )
    points, n_points = runtime.materialize_with_count(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "group", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    reach = 2 - 2 * threshold + _TOLERANCE
    axes = _fit_principal_axes(points, n_axes)
    blocks = _sort_by_grid_cell(points, axes, math.sqrt(reach), block_rows)
    pairs = find_candidate_block_pairs(
        blocks, math.ceil(n_points / block_rows), axes.shape[1], reach
    )
    matches, _ = frames.materialize_and_count(
        _join_blocks(blocks, pairs, threshold, reach)
    )

    degrees = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.selectExpr("id AS left", "root AS right"))
    results_by_digest, _ = frames.materialize_and_count(
        points.join(degrees, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    component_id = F.coalesce("component_id", "id")
    return frames.join_lookup_table(
        vectors.select("id", "digest"), results_by_digest, "digest"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None
) -> np.ndarray:
    """L2-normalise the vectors, first scaling by the maximum absolute value to avoid overflow."""
    values, offsets = arrays.flatten(vectors)
    values = values.astype(np.float64)
    row_indices = arrays.offsets_to_row_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_indices]
    return arrays.to_dense_matrix(arrays.to_list_array(values, offsets), n_dims)


def _fit_principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the points as matrix columns."""
    n_dims = min(points.agg(F.max(F.size("vector"))).first()[0] or 1, _MAX_FITTED_WIDTH)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _normalise_vectors(batch["vector"], n_dims)]
            )
            total += augmented.T @ augmented
        return total

    moments = frames.sum_arrays(
        points.select("vector"), compute_moments, (n_dims + 1, n_dims + 1)
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter)[1][:, ::-1][:, :n_axes]


def _sort_by_grid_cell(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort the points by ``space`` and grid cell, adding ``place``, ``position`` and ``block``.

    ``space`` is the blocking key, a hash of the group and dimension. ``place`` is the projection.
    """

    def project(slices: frames.Slices) -> Iterator[Sequence]:
        for (vectors,) in slices:
            projections = (_normalise_vectors(vectors, len(axes)) @ axes).ravel()
            offsets = np.arange(len(vectors) + 1) * axes.shape[1]
            cells = np.floor(projections / epsilon).astype(np.int32)
            yield arrays.to_list_array(projections, offsets), arrays.to_list_array(
                cells, offsets
            )

    grid_points = points.selectExpr(
        "id",
        "copies",
        "group",
        "vector",
        "xxhash64(group, size(vector)) AS space",
        "1 AS one",
    )
    schema = "place array<double>, cell array<int>"
    grid_points = runtime.materialize(
        frames.with_arrow_columns(grid_points, [F.col("vector")], project, schema)
    )
    ordered = with_running_totals(
        grid_points, ["one"], ["space", "cell", "id"], []
    ).selectExpr(
        *("id", "copies", "group", "vector", "space", "place"),
        "running_one AS position",
        f"(running_one - 1) DIV {block_rows} AS block",
    )
    return runtime.materialize(ordered)


def find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Return block pairs (``low`` <= ``high``) with bounding boxes within squared distance ``reach``.

    Traverses a bounding box hierarchy from the root, expanding only the nearby pairs at each level.
    """

    def build_corner_expr(agg_func: str, column: str) -> str:
        return f"array({', '.join(f'{agg_func}({column}[{axis}])' for axis in range(n_axes))})"

    def merge_boxes(boxes: DataFrame, group_expr: str) -> DataFrame:
        bounds = ("min(first) first", "max(last) last")
        corners = (
            f"{build_corner_expr('min', 'lower')} lower",
            f"{build_corner_expr('max', 'upper')} upper",
        )
        merged = boxes.groupBy(F.expr(group_expr).alias("part")).agg(
            *map(F.expr, bounds + corners)
        )
        return frames.materialize_and_count(merged)[0]

    point_boxes = blocks.selectExpr(
        "block", "space first", "space last", "place lower", "place upper"
    )
    levels = [merge_boxes(point_boxes, "block")]
    while _FAN_OUT ** len(levels) < n_blocks:
        levels.append(merge_boxes(levels[-1], f"part DIV {_FAN_OUT}"))

    squared_distance = " + ".join(
        f"pow(greatest(0, a.lower[{axis}] - b.upper[{axis}], b.lower[{axis}] - a.upper[{axis}]), 2)"
        for axis in range(n_axes)
    )
    pairs = blocks.sparkSession.range(0, 1, 1, 1).selectExpr("id AS low", "id AS high")
    for boxes in reversed(levels):
        for side, alias in (("low", "a"), ("high", "b")):
            children = boxes.selectExpr(
                f"part DIV {_FAN_OUT} AS {side}", f"struct(*) AS {alias}"
            )
            pairs = pairs.join(children, side)
        candidates = pairs.filter(
            f"a.part <= b.part AND b.first <= a.last AND {squared_distance} <= {reach!r}D"
        )
        pairs, _ = frames.materialize_and_count(
            candidates.selectExpr("a.part AS low", "b.part AS high")
        )
    return pairs


def _join_blocks(
    blocks: DataFrame, pairs: DataFrame, threshold: float, reach: float
) -> DataFrame:
    """Return ``n_links`` and the local component ``root`` for each matched ``id`` per block pair."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("position"), threshold, reach)

    required_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    tiles = blocks.join(required_blocks, "block").groupBy("low", "high")
    return tiles.applyInArrow(process_tile, "id long, n_links long, root long")


def iter_candidate_leaf_pairs(
    projections: np.ndarray, left: slice, right: slice, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two identical or disjoint ranges, yielding leaf pairs that may match."""
    a, b = projections[left], projections[right]
    if not len(a) or not len(b):
        return
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    if (np.maximum(gaps, 0) ** 2).sum() > reach:
        return
    if max(len(a), len(b)) <= _LEAF_ROWS:
        yield left, right
        return
    if len(a) < len(b):
        left, right = right, left
    middle = (left.start + left.stop) // 2
    first = slice(left.start, middle)
    second = slice(middle, left.stop)
    if left == right:
        child_pairs = [(first, first), (first, second), (second, second)]
    else:
        child_pairs = [(first, right), (second, right)]
    for pair in child_pairs:
        yield from iter_candidate_leaf_pairs(projections, *pair, reach)


def _join_tile(tile: pa.Table, threshold: float, reach: float) -> pa.Table:
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    groups = tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    projections = arrays.to_dense_matrix(tile["place"])
    low_end, high_start = np.searchsorted(block_ids, [block_ids[0] + 1, block_ids[-1]])
    node_to_row = np.argsort(ids)
    row_to_node = np.argsort(node_to_row)

    n_links = np.zeros(len(ids), np.int64)
    edges = [(row_to_node[:0], row_to_node[:0])]
    space_offsets = arrays.runs(tile["space"].to_numpy())
    for start, end in zip(space_offsets[:-1], space_offsets[1:]):
        if start >= low_end or end <= high_start or end - start < 2:
            continue
        unit_vectors = _normalise_vectors(tile["vector"][start:end])
        block_ranges = slice(0, min(low_end, end) - start), slice(
            max(high_start - start, 0), end - start
        )
        for left, right in iter_candidate_leaf_pairs(
            projections[start:end], *block_ranges, reach
        ):
            is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
            is_match &= groups[start:end][left, None] == groups[start:end][right]
            a, b = np.nonzero(np.triu(is_match, 1) if left == right else is_match)
            a = a + start + left.start
            b = b + start + right.start
            np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
            edges.append(build_spanning_edges(row_to_node[a], row_to_node[b], len(ids)))

    nodes, roots = build_spanning_edges(*map(np.concatenate, zip(*edges)), len(ids))
    root_ids = ids.copy()
    root_ids[node_to_row[nodes]] = ids[node_to_row[roots]]
    return pa.table({"id": ids, "n_links": n_links, "root": root_ids}).filter(
        n_links > 0
    )
