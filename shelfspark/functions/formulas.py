"""Named SQL expressions, for aggregations and projections that are more readable as SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.settings import MAX_CLUSTERS


def named_exprs(**exprs: str) -> list[Column]:
    """Build aliased columns for ``agg`` or ``select``.

    Example: ``agg(*named_exprs(units="sum(quantity)"))``.
    """
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def with_expr_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns, as in ``with_expr_columns(df, price="revenue / units")``."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def collect_clusters_expr(element_expr: str) -> str:
    """Build an aggregate that collects ``element_expr`` from one row per cluster, for broadcast."""
    error_expr = (
        f"raise_error('A segmentation cannot have more than {MAX_CLUSTERS} clusters.')"
    )
    return f"if(count(*) <= {MAX_CLUSTERS}, collect_list({element_expr}), {error_expr})"


def sum_columns(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return named_exprs(**{column: f"sum({column})" for column in columns})
