"""Brute-force reference implementations used to verify the Spark clustering and itemset jobs."""

from collections import Counter
from math import comb

import numpy as np
import pandas as pd

from shelfspark.schemas import FEATURES


def filter_valid_products(products: pd.DataFrame) -> pd.DataFrame:
    values = products[list(FEATURES)].to_numpy(float)
    return products[(np.isfinite(values) & (values >= 0)).all(axis=1)]


def z_scores(
    products: pd.DataFrame, log=True, fitted_on: pd.DataFrame | None = None
) -> np.ndarray:
    values, reference = (
        pdf[list(FEATURES)].to_numpy(float)
        for pdf in (products, products if fitted_on is None else fitted_on)
    )
    if log:
        values = np.log1p(values)
        reference = np.log1p(reference)
    has_variance = np.ptp(reference, axis=0) > 0
    return np.where(
        has_variance,
        (values - reference.mean(0)) / np.where(has_variance, reference.std(0), 1),
        0,
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return ((points - cluster_means(points, labels)[cluster_indices]) ** 2).sum()


def run_lloyd(
    points: np.ndarray, centres: np.ndarray, limit=300
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final labels, updated centres and iteration count."""
    centres, previous_labels = centres.copy(), None
    for iteration in range(1, limit + 1):
        labels = squared_distances(points, centres).argmin(axis=1)
        centres[np.unique(labels)] = cluster_means(points, labels)
        if previous_labels is not None and (labels == previous_labels).all():
            break
        previous_labels = labels
    return labels, centres, iteration


def fit_best_kmeans(points: np.ndarray, k: int, restarts=20, seed=7) -> np.ndarray:
    """Run k-means++ to convergence ``restarts`` times and return the lowest-inertia labels."""
    rng, run_labels = np.random.default_rng(seed), []
    for _ in range(restarts):
        centres = [points[rng.integers(len(points))]]
        while len(centres) < k:
            weights = squared_distances(points, np.array(centres)).min(axis=1)
            centres.append(points[rng.choice(len(points), p=weights / weights.sum())])
        run_labels.append(run_lloyd(points, np.array(centres))[0])
    return min(run_labels, key=lambda labels: inertia(points, labels))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        if sizes[label] > 1:
            intra_dist = distance_sums[label] / (sizes[label] - 1)
            inter_dist = np.delete(distance_sums / sizes, label).min()
            scores[i] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1)
    return scores


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    shared_pairs, pairs_a, pairs_b = (
        sum(comb(count, 2) for count in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected = pairs_a * pairs_b / comb(len(labels_a), 2)
    return (
        1
        if shared_pairs == pairs_a == pairs_b
        else (shared_pairs - expected) / ((pairs_a + pairs_b) / 2 - expected)
    )


def assert_good_fit(points: np.ndarray, labels: np.ndarray, rel_tol=0.05) -> None:
    """Assert that the fit has converged, identical points share a label and inertia is near-optimal."""
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    distances = squared_distances(points, cluster_means(points, labels))
    in_nearest_cluster = (
        distances[np.arange(len(points)), cluster_indices]
        <= distances.min(axis=1) + 1e-12
    )
    assert in_nearest_cluster.mean() >= 0.99
    labelled_points = np.column_stack([points, labels])
    assert len(np.unique(labelled_points, axis=0)) == len(np.unique(points, axis=0))
    best_inertia = inertia(points, fit_best_kmeans(points, cluster_indices.max() + 1))
    assert inertia(points, labels) <= best_inertia * (1 + rel_tol) + 1e-9


def assert_good_segmentation(products: pd.DataFrame) -> None:
    """Assert a good fit and k per group, and consecutive cluster IDs with general goods first."""
    next_cluster = 0
    for _, group in sorted(
        products.groupby("segment_group"), key=lambda item: item[0] == "excise"
    ):
        points, labels = z_scores(group), group["cluster"].to_numpy()
        k = len(set(labels))
        assert set(labels) == set(range(next_cluster, next_cluster + k))
        next_cluster += k
        k_range = range(2, min(10, len(points) - 1, len(np.unique(points, axis=0))) + 1)
        if not k_range:
            assert k == 1
            continue
        assert k in k_range
        assert_good_fit(points, labels)
        best_silhouette = max(
            silhouettes(points, fit_best_kmeans(points, candidate_k)).mean()
            for candidate_k in k_range
        )
        assert silhouettes(points, labels).mean() >= best_silhouette - 0.03


def frequent_sets(
    baskets: list[set[str]], min_receipts: int, max_size=4
) -> list[tuple]:
    """Return one row per frequent itemset by intersecting the products' receipt ID sets (Eclat)."""
    receipts_by_product: dict[str, set[int]] = {}
    for receipt_id, basket in enumerate(baskets):
        for code in basket:
            receipts_by_product.setdefault(code, set()).add(receipt_id)
    rows = []

    def extend_itemset(
        prefix: list[str], candidates: list[tuple[str, set[int]]]
    ) -> None:
        candidates = [
            (code, receipt_ids)
            for code, receipt_ids in candidates
            if len(receipt_ids) >= min_receipts
        ]
        for i, (code, receipt_ids) in enumerate(candidates):
            itemset, support = [*prefix, code], len(receipt_ids) / len(baskets)
            if prefix:
                expected_support = np.prod(
                    [len(receipts_by_product[item]) / len(baskets) for item in itemset]
                )
                rows.append(
                    (
                        "+".join(itemset),
                        len(itemset),
                        len(receipt_ids),
                        support,
                        support / expected_support,
                    )
                )
            if len(itemset) < max_size:
                extend_itemset(
                    itemset,
                    [
                        (other_code, receipt_ids & other_ids)
                        for other_code, other_ids in candidates[i + 1 :]
                    ],
                )

    extend_itemset([], sorted(receipts_by_product.items()))
    return rows
