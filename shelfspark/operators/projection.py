"""Principal component analysis (PCA) of the scaled features, for plotting segments in 2D.

Spark aggregates the covariance matrix, whose size depends on the number of features rather than
the number of products. Only that matrix is collected to the driver and decomposed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfspark import runtime
from shelfspark.functions.vectors import array_expr
from shelfspark.settings import DEFAULTS, Settings

COMPONENTS_SCHEMA = (
    "component INT, feature STRING, loading DOUBLE, explained_variance_ratio DOUBLE"
)


class TooFewProductsError(ValueError):
    """Raised when there are too few products to compute principal components."""


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading unit eigenvectors, each signed so that its largest loading is positive.

    Attributes:
        features: The feature names, in coordinate order.
        loadings: A matrix with one row per component and one column per feature.
        variance_ratios: Each component's explained variance ratio; None if total variance is zero.
    """

    features: tuple[str, ...]
    loadings: np.ndarray
    variance_ratios: list[float | None]

    @classmethod
    def fit(
        cls, scaled: DataFrame, settings: Settings = DEFAULTS, n_components: int = 2
    ) -> "PrincipalComponents":
        """Fit PCA to standardised points, which are already centred."""
        n_features = len(settings.features)
        rows, columns = np.tril_indices(n_features)
        index_pairs = zip(rows, columns, strict=True)
        moment_exprs = (
            f"avg(get(point, {i}) * get(point, {j}))" for i, j in index_pairs
        )
        n_products, moments = scaled.selectExpr(
            "count(*)", array_expr(moment_exprs)
        ).first()
        if n_products < 2:
            raise TooFewProductsError(
                f"Principal components need two usable products, got {n_products}."
            )

        covariance = np.zeros((n_features, n_features))
        covariance[rows, columns] = moments
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
        loadings = eigenvectors.T[::-1][:n_components]
        max_abs_indices = np.abs(loadings).round(12).argmax(axis=1)
        signs = np.sign(loadings[np.arange(len(loadings)), max_abs_indices])
        total_variance = covariance.trace()
        ratios = [
            float(max(value, 0) / total_variance) if total_variance else None
            for value in eigenvalues[::-1]
        ]
        return cls(settings.features, loadings * signs[:, None], ratios[:n_components])

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings as a DataFrame with one row per component and feature."""
        rows = [
            (component, feature, float(loading), ratio)
            for component, (loadings, ratio) in enumerate(
                zip(self.loadings, self.variance_ratios), 1
            )
            for feature, loading in zip(self.features, loadings, strict=True)
        ]
        return runtime.create_small_dataframe(spark, rows, COMPONENTS_SCHEMA)

    def project(self, scaled: DataFrame) -> DataFrame:
        """Return each product's ``cluster`` and projected coordinates ``pc1``, ``pc2``, etc."""
        require_clusters(scaled)
        projection_exprs = (
            " + ".join(
                f"get(point, {index}) * {loading!r}D"
                for index, loading in enumerate(loadings)
            )
            + f" AS pc{component}"
            for component, loadings in enumerate(self.loadings.tolist(), 1)
        )
        return scaled.selectExpr("product_code", "cluster", *projection_exprs)


def require_clusters(products: DataFrame) -> None:
    """Raise ``ValueError`` if ``products`` has no ``cluster`` column."""
    if "cluster" not in products.columns:
        raise ValueError(
            "The products have no cluster column; run the cluster stage first."
        )
