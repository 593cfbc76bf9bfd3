"""Dense NumPy kernels that a task applies to one bounded block of points.

Spark partitions the points into blocks, distributes the centroids and aggregates the results.
Within a task, distances to hundreds of centroids reduce to a matrix product, which is far faster in
NumPy than in row expressions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Large matrices are processed in chunks of about this side length, which fit in the CPU cache.
_CHUNK_SIZE = 192

# Shrink the norms slightly to absorb rounding error, so equal points have a distance of exactly 0.
_NORM_SHRINK = 1 - 1e-14


def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of numbers or uniformly shaped lists to NumPy, one axis per level."""
    values = column.combine_chunks()
    shape = [len(column)]
    while pa.types.is_list(values.type):
        inner = values.flatten()
        shape.append(len(inner) // max(len(values), 1))
        values = inner
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow. This is the inverse of ``to_numpy``."""
    values = pa.array(array.ravel())
    for width in reversed(array.shape[1:]):
        offsets = np.arange(0, len(values) + 1, width, dtype=np.int32)
        values = pa.ListArray.from_arrays(offsets, values)
    return values


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [to_numpy(table[name]) for name in names]


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices that cover ``length`` elements."""
    return (slice(start, start + step) for start in range(0, length, step))


def _distance_factors(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is |p|^2 - 2 p.o + |o|^2 for every point p and other o."""
    norms, other_norms = (
        _NORM_SHRINK * np.einsum("ij,ij->i", rows, rows) for rows in (points, others)
    )
    left = np.column_stack([-2 * points, norms, np.ones(len(points))])
    return left, np.vstack([others.T, np.ones(len(others)), other_norms])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances, with one row per point."""
    sq_distances = np.matmul(*_distance_factors(points, others))
    return np.maximum(sq_distances, 0, out=sq_distances)


def find_nearest_neighbours(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest neighbour in ``others``."""
    left, right = _distance_factors(points, others)
    chunks = iter_slices(len(points), _CHUNK_SIZE * _CHUNK_SIZE // len(others) + 1)
    indices = np.concatenate([(left[chunk] @ right).argmin(axis=1) for chunk in chunks])
    return indices, np.square(points - others[indices]).sum(axis=1)


def iter_distance_chunks(
    points: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the Euclidean distance matrix in chunks, as (row slice, column slice, distances)."""
    left, right = _distance_factors(points, others)
    for col_slice in iter_slices(len(others), _CHUNK_SIZE):
        right_chunk = np.ascontiguousarray(right[:, col_slice])
        for row_slice in iter_slices(len(points), _CHUNK_SIZE):
            sq_distances = left[row_slice] @ right_chunk
            sq_distances[sq_distances < 0] = 0
            yield row_slice, col_slice, np.sqrt(sq_distances, out=sq_distances)


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each run and point.

    ``centroids`` has shape (runs, k, dimensions).
    """
    n_runs, k, dimensions = centroids.shape
    left, right = _distance_factors(
        centroids.swapaxes(0, 1).reshape(-1, dimensions), points
    )
    left_by_cluster = left.reshape(k, n_runs, -1)
    labels = np.zeros((n_runs, len(points)), np.min_scalar_type(k))
    for chunk in iter_slices(
        len(points), max(_CHUNK_SIZE * _CHUNK_SIZE // (2 * n_runs), _CHUNK_SIZE)
    ):
        min_sq_distances = left_by_cluster[0] @ right[:, chunk]
        for cluster in np.arange(1, k, dtype=labels.dtype):
            sq_distances = left_by_cluster[cluster] @ right[:, chunk]
            np.maximum(
                labels[:, chunk],
                cluster * (sq_distances < min_sq_distances),
                out=labels[:, chunk],
            )
            np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return labels


def sum_by_cluster(labels: np.ndarray, k: int, values: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` per run and cluster, returning shape (runs, k, columns)."""
    n_runs = len(labels)
    clusters = np.arange(k, dtype=labels.dtype)[:, None]
    sums = np.zeros((n_runs * k, values.shape[1]))
    for chunk in iter_slices(
        len(values), max(_CHUNK_SIZE * _CHUNK_SIZE // (n_runs * k), _CHUNK_SIZE)
    ):
        is_member = labels[:, None, chunk] == clusters
        sums += is_member.reshape(n_runs * k, -1).astype(float) @ values[chunk]
    return sums.reshape(n_runs, k, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing step."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def weighted_sample(
    points: np.ndarray,
    weights: np.ndarray,
    seeds: np.ndarray,
    round_id: int,
    count: int,
) -> np.ndarray:
    """Sample up to ``count`` points by weight, returning rows of (sampling key, coordinates).

    Each point gets an exponentially distributed key with its weight as the rate, determined by its
    seed and ``round_id``. The smallest keys across all blocks form a weighted sample without
    replacement (Efraimidis and Spirakis, 2006), regardless of partitioning.
    """
    bits = splitmix64(seeds.view(np.uint64) ^ splitmix64(np.array([round_id])))
    exponentials = -np.log(((bits >> np.uint64(12)) + 0.5) / 2.0**52)
    eligible = np.flatnonzero(weights > 0)
    sampling_keys = exponentials[eligible] / weights[eligible]
    selected = np.argsort(sampling_keys)[:count]
    return np.column_stack([sampling_keys[selected], points[eligible[selected]]])


def earliest(count: int, *arrivals: np.ndarray) -> np.ndarray:
    """Merge one round of per-block ``weighted_sample`` results, keeping the smallest keys."""
    rows = np.vstack(arrivals)
    return rows[np.lexsort(rows.T[::-1])[:count]]


def silhouette_samples(
    mean_distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each point's silhouette from its mean distance to all members of each cluster.

    A point scores 0 if it is in a singleton cluster, or at distance 0 from both its own cluster and
    the nearest other cluster.
    """
    is_own_cluster = np.arange(len(sizes)) == labels[:, None]
    cluster_size = sizes[labels]
    intra_distance = (
        mean_distances[is_own_cluster] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    inter_distance = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (cluster_size > 1) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(labels)),
        where=is_defined,
    )
