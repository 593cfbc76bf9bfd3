"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance.

MLlib's evaluator uses squared distances, which is cheap but gives different scores and can favour
a different k. The unsquared score needs each product's mean distance to every cluster. This module
computes it in two ways, neither of which materializes a row per pair of products.

* Exact: each pair of blocks forms a tile, computed as a matrix product, which emits only distance
  sums per point and cluster. The cost is quadratic, but evenly distributed.
* Approximate: each cluster is divided into small cells, and every product is compared with the
  count, mean and variance of each cell. All products are scored and contribute to the cells, and
  the cost is linear. Only the shape of each cell is lost, so the result is exact for a cluster with
  no more distinct points than cells.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfspark import runtime
from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.operators import kernels
from shelfspark.operators.passes import (
    GroupState,
    GroupStates,
    init_group_states,
    merge_by_key,
)
from shelfspark.operators.point_blocks import Batch, Block, PointBlocks

_PIVOTS_PER_ROUND = 96
CELLS_PER_CLUSTER = 2 * _PIVOTS_PER_ROUND

# Number of points per strip when aggregating distance sums across a block's tiles.
_STRIP_SIZE = 4_096

_SCORES_SCHEMA = "cluster INT, n_products DOUBLE, summed DOUBLE"
_DISTANCE_SUMS_SCHEMA = """block INT, strip INT, weights ARRAY<DOUBLE>, clusters ARRAY<INT>,
    other_clusters ARRAY<INT>, n_others ARRAY<DOUBLE>, distances ARRAY<ARRAY<DOUBLE>>"""


def approximate_silhouettes(states: GroupStates) -> None:
    """Approximate the silhouette scores of all clusterings of each group in four shared passes.

    Each state's ``clusterings`` maps a name to its centres, or to None to use the stored
    ``cluster``. Adds ``sizes`` and ``summed`` silhouette scores, both keyed by name and cluster.
    """
    merge_samples = merge_by_key(partial(kernels.earliest, _PIVOTS_PER_ROUND))
    states.change(lambda state: GroupState(**vars(state), pivots={}))
    for _ in range(CELLS_PER_CLUSTER // _PIVOTS_PER_ROUND):
        states.step(_sample_pivots, merge_samples, _add_pivots)
    states.step(_aggregate_cell_moments, merge_by_key(np.add), _finalize_cells)
    states.step(_aggregate_silhouettes, merge_by_key(np.add), _store_silhouette_sums)


def estimated_silhouettes(
    labelled: DataFrame, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Approximate ``exact_silhouettes`` in linear time using cells."""

    def report_scores(state: GroupState) -> Iterator[Batch]:
        for (name, cluster), size in state.sizes.items():
            row = {
                "cluster": cluster,
                "n_products": size,
                "summed": state.summed[name, cluster],
            }
            yield {column: np.array([value]) for column, value in row.items()}

    with PointBlocks(labelled, keys, seed, labels=["cluster"]) as blocks:
        states = init_group_states(
            blocks,
            blocks.groups,
            lambda _: GroupState(clusterings={"stored": None}, done=False),
        )
        approximate_silhouettes(states)
        return _average_by_cluster(states.results(report_scores, _SCORES_SCHEMA), keys)


def exact_silhouettes(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean ``silhouette`` of each ``cluster`` and its group's ``group_silhouette``.

    Distances are computed within each ``keys`` group. Both scores are null if it has one cluster.
    """
    with PointBlocks(labelled, keys, labels=["cluster"]) as blocks:
        replicated = blocks.rows.selectExpr(
            *blocks.keys,
            *("block", "cluster", "point", "weight"),
            "explode(sequence(0, n_blocks - 1)) AS partner",
        )
        tiles = with_expr_columns(
            replicated, low="least(block, partner)", high="greatest(block, partner)"
        )
        distance_sums = blocks.apply(
            tiles, ["low", "high"], _sum_tile_distances, _DISTANCE_SUMS_SCHEMA
        )
        scores = blocks.apply(
            distance_sums, ["block", "strip"], _score_from_sums, _SCORES_SCHEMA
        )
        return runtime.materialize(_average_by_cluster(scores, keys))


def _average_by_cluster(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    score_template = f"CASE WHEN count(*) {window} > 1 THEN round({{}}, 12) END"
    totals = scores.groupBy(*keys, "cluster").agg(*sum_columns("n_products", "summed"))
    return totals.select(
        *keys,
        "cluster",
        *named_exprs(
            n_products="BIGINT(n_products)",
            silhouette=score_template.format("summed / n_products"),
            group_silhouette=score_template.format(
                f"sum(summed) {window} / sum(n_products) {window}"
            ),
        ),
    )


def _sum_scores_by_cluster(
    mean_distances: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
) -> Batch:
    scores = kernels.silhouette_samples(mean_distances, labels, sizes)
    return {
        "n_products": np.bincount(labels, weights, len(sizes)),
        "summed": np.bincount(labels, weights * scores, len(sizes)),
    }


def _iter_cluster_members(
    block: Block, state: GroupState
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each (clustering name, cluster) key with the indices of its rows in the block."""
    for name, centres in state.clusterings.items():
        if centres is None:
            labels = block.cluster
        else:
            labels = kernels.assign_clusters(block.points, centres[None])[0]
        for cluster in np.unique(labels).tolist():
            yield (name, cluster), np.flatnonzero(labels == cluster)


def _sample_pivots(block: Block, state: GroupState) -> dict:
    """Sample the pivots that define the cells. The first round is uniform; later rounds weight by
    squared distance to the nearest pivot, so that outliers get their own cells."""
    samples = {}
    for key, rows in _iter_cluster_members(block, state):
        points = block.points[rows]
        sample_weights = block.weights[rows]
        round_id = -1
        if state.pivots:
            sample_weights = (
                sample_weights
                * kernels.find_nearest_neighbours(points, state.pivots[key])[1]
            )
            round_id = -2
        samples[key] = kernels.weighted_sample(
            points, sample_weights, block.draws[rows], round_id, _PIVOTS_PER_ROUND
        )
    return samples


def _add_pivots(state: GroupState, arrivals: dict) -> None:
    new_pivots = {key: arrivals[key][:, 1:] for key in sorted(arrivals)}
    state.pivots = merge_by_key(lambda a, b: np.vstack([a, b]))(
        state.pivots, new_pivots
    )


def _aggregate_cell_moments(block: Block, state: GroupState) -> dict:
    """Sum the weights, squared distances and offsets of the points nearest to each pivot."""
    moments = {}
    for key, rows in _iter_cluster_members(block, state):
        points = block.points[rows]
        pivots = state.pivots[key]
        cell_ids, _ = kernels.find_nearest_neighbours(points, pivots)
        offsets = points - pivots[cell_ids]
        terms = np.column_stack(
            [np.ones(len(rows)), np.square(offsets).sum(axis=1), offsets]
        )
        moments[key] = np.zeros((len(pivots), terms.shape[1]))
        np.add.at(moments[key], cell_ids, terms * block.weights[rows, None])
    return moments


def _finalize_cells(state: GroupState, moments: dict) -> None:
    state.cells = {
        key: _build_cells(pivots, moments[key]) for key, pivots in state.pivots.items()
    }
    state.sizes = {key: moments[key][:, 0].sum() for key in state.pivots}
    del state.pivots


def _build_cells(
    pivots: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cluster's cell means, with spread as an extra coordinate, and their weight shares.

    The mean distance from a point to a cell's members is approximated by the distance to their
    mean, with their spread orthogonal to that direction added in quadrature. This spread is their
    total variance minus one dimension's share. A cell's effective dimensionality lies between that
    of its cluster and the number of features, so the geometric mean of the two is used.
    """
    weights = np.maximum(moments[:, 0], 1)
    offsets = moments[:, 2:] / weights[:, None]
    shares = moments[:, 0] / moments[:, 0].sum()
    variances = np.maximum(moments[:, 1] / weights - np.square(offsets).sum(axis=1), 0)
    means = pivots + offsets

    centred = (means - shares @ means) * np.sqrt(shares)[:, None]
    eigenvalues = np.square(np.linalg.svd(centred, compute_uv=False))
    effective_dims = (
        eigenvalues.sum() ** 2 / np.square(eigenvalues).sum()
        if np.square(eigenvalues).any()
        else 1
    )
    spreads = np.sqrt(variances * max(0, 1 - (effective_dims * means.shape[1]) ** -0.5))
    return np.column_stack([means, spreads]), shares


def _aggregate_silhouettes(block: Block, state: GroupState) -> dict:
    points = np.pad(block.points, [(0, 0), (0, 1)])
    score_sums = {}
    for key, rows in _iter_cluster_members(block, state):
        clusters = [other for other in state.cells if other[0] == key[0]]
        mean_distances = np.zeros((len(rows), len(clusters)))
        for column, (cells, shares) in enumerate(map(state.cells.get, clusters)):
            for row_slice, col_slice, distances in kernels.iter_distance_chunks(
                points[rows], cells
            ):
                mean_distances[row_slice, column] += distances @ shares[col_slice]
        labels = np.full(len(rows), clusters.index(key))
        sizes = np.array([state.sizes[cluster] for cluster in clusters])
        score_sums[key] = block.weights[rows] @ kernels.silhouette_samples(
            mean_distances, labels, sizes
        )
    return score_sums


def _store_silhouette_sums(state: GroupState, summed: dict) -> None:
    state.summed, state.done = summed, True


def _to_sorted_arrays(rows: pa.Table) -> list[np.ndarray]:
    """Return a block's points, weights and clusters, sorted so every task gets the same order."""
    points, weights, clusters = kernels.columns(rows, "point", "weight", "cluster")
    order = np.lexsort([*points.T, clusters])
    return [points[order], weights[order], clusters[order]]


def _sum_tile_distances(tile: pa.Table) -> Iterator[Batch]:
    """Sum the distances from each point in a tile to each cluster in the tile's other block."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    points = {}
    weights = {}
    clusters = {}
    cluster_ids = {}
    membership = {}
    for block in {low, high}:
        rows = tile.filter(pc.equal(tile["block"], block))
        points[block], weights[block], clusters[block] = _to_sorted_arrays(rows)
        cluster_ids[block], labels = np.unique(clusters[block], return_inverse=True)
        membership[block] = (
            np.eye(len(cluster_ids[block]))[labels] * weights[block][:, None]
        )

    low_sums = np.zeros((len(points[low]), len(cluster_ids[high])))
    high_sums = np.zeros((len(points[high]), len(cluster_ids[low])))
    for row_slice, col_slice, distances in kernels.iter_distance_chunks(
        points[low], points[high]
    ):
        low_sums[row_slice] += distances @ membership[high][col_slice]
        high_sums[col_slice] += distances.T @ membership[low][row_slice]

    # On a diagonal tile (low == high) both keys are equal, so the block is counted only once.
    for (block, other_block), distance_sums in {
        (low, high): low_sums,
        (high, low): high_sums,
    }.items():
        for strip in kernels.iter_slices(len(distance_sums), _STRIP_SIZE):
            row = {
                "block": block,
                "strip": strip.start,
                "weights": weights[block][strip],
                "clusters": clusters[block][strip],
                "other_clusters": cluster_ids[other_block],
                "n_others": membership[other_block].sum(axis=0),
                "distances": distance_sums[strip].T,
            }
            yield {name: np.array([value]) for name, value in row.items()}


def _score_from_sums(tiles: pa.Table) -> Iterator[Batch]:
    """Combine one strip's distance sums from every tile into silhouette sums per cluster."""
    weights, clusters = (
        tiles[name][0].values.to_numpy() for name in ("weights", "clusters")
    )
    other_clusters, counts, distance_sums = (
        kernels.to_numpy(pc.list_flatten(tiles[name]))
        for name in ("other_clusters", "n_others", "distances")
    )
    cluster_ids, positions = np.unique(other_clusters, return_inverse=True)
    one_hot = np.eye(len(cluster_ids))[positions]
    sizes = counts @ one_hot
    labels = np.searchsorted(cluster_ids, clusters)
    mean_distances = distance_sums.T @ one_hot / sizes
    yield {
        "cluster": cluster_ids,
        **_sum_scores_by_cluster(mean_distances, labels, weights, sizes),
    }
