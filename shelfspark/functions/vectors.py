"""SQL expressions over points, represented as fixed-length arrays of doubles.

Expressions are unrolled per coordinate so that Spark can use codegen. Coordinates are read with
``get``: the bounds check of ``point[i]`` generates so much code that the JVM may not optimise the
stage.
"""

from collections.abc import Iterable


def array_expr(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def map_coordinates_expr(template: str, dimensions: int) -> str:
    """Build a SQL array of ``template``, substituting each coordinate index for ``{i}``."""
    return array_expr(template.format(i=index) for index in range(dimensions))


def sum_coordinates_expr(template: str, dimensions: int) -> str:
    """Build a SQL sum of ``template``, substituting each coordinate index for ``{i}``."""
    return f"({' + '.join(template.format(i=index) for index in range(dimensions))})"


def squared_norm_expr(point: str, dimensions: int) -> str:
    """Build an expression for the squared Euclidean norm of a point."""
    return sum_coordinates_expr(f"power(get({point}, {{i}}), 2)", dimensions)


def squared_distance(left: str, right: str, dimensions: int) -> str:
    """Build an expression for the squared Euclidean distance between two points."""
    return sum_coordinates_expr(
        f"power(get({left}, {{i}}) - get({right}, {{i}}), 2)", dimensions
    )


def nearest_centroid_expr(point: str, centroids: str) -> str:
    """Build a struct of ``squared_distance`` and ``cluster`` for the centroid nearest to ``point``.

    ``centroids`` holds structs of ``cluster`` and ``centre``; ties go to the lowest cluster id.
    Spark evaluates higher-order array functions in interpreted mode, where the inner loop is faster
    than an unrolled sum.
    """
    differences = f"zip_with({point}, one.centre, (own, other) -> own - other)"
    distance = f"aggregate({differences}, 0D, (so_far, gap) -> so_far + gap * gap)"
    candidate = f"struct({distance} AS squared_distance, one.cluster AS cluster)"
    return f"array_min(transform({centroids}, one -> {candidate}))"
