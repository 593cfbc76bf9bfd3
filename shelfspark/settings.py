"""Configuration for a segmentation run."""

from dataclasses import dataclass

from shelfspark.schemas import FEATURES

# Centroids are sent to every task, so the cluster count is capped wherever a model is used.
MAX_CLUSTERS = 10_000

SILHOUETTE_METHODS = ("cells", "exact")


@dataclass(frozen=True)
class Settings:
    """Data selection, preprocessing and clustering parameters.

    Attributes:
        year: Year to analyse. Cleaning drops lines from other years.
        features: Product columns to cluster on.
        log_transform: Apply ln(1 + x) before scaling. Sales are so right-skewed that K-Means
            otherwise only isolates a few best sellers.
        separate_excise: Scale and cluster excise goods separately, since their prices would
            distort the segments of the other products.
        strict: Fail on products with unusable features instead of excluding them.
        k_min: Minimum number of clusters to evaluate.
        k_max: Maximum number of clusters to evaluate.
        restarts: Number of K-Means runs per k. The run with the lowest inertia is selected.
        max_iterations: Maximum number of Lloyd iterations per run.
        tolerance: Convergence threshold. A run has converged when the next iteration would
            reassign at most 0.5% of products and the sum of squared centroid shifts would be at
            most this fraction of the mean feature variance. If 0, iterate until nothing changes.
        silhouette_method: Method used to score each k, regardless of data size: ``cells`` (linear
            time, accurate to within 0.01) or ``exact`` (quadratic time).
        seed: Seed for all random operations.
    """

    year: int = 2025
    features: tuple[str, ...] = FEATURES
    log_transform: bool = True
    separate_excise: bool = True
    strict: bool = False
    k_min: int = 2
    k_max: int = 10
    restarts: int = 20
    max_iterations: int = 300
    tolerance: float = 1e-4
    silhouette_method: str = "cells"
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("At least one feature is needed.")
        if not 2 <= self.k_min <= self.k_max:
            raise ValueError("Expected 2 <= k_min <= k_max.")
        if self.restarts < 1 or self.max_iterations < 1:
            raise ValueError("restarts and max_iterations must be at least 1.")
        if self.seed < 0 or not self.tolerance >= 0:
            raise ValueError("The seed and the tolerance must not be negative.")
        if self.silhouette_method not in SILHOUETTE_METHODS:
            raise ValueError(
                f"Expected one of {SILHOUETTE_METHODS} as the silhouette method."
            )


DEFAULTS = Settings()
