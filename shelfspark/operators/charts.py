"""Compute the data for exploratory charts of a product table."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.functions.vectors import array_expr
from shelfspark.operators.ranking import (
    compute_exact_quantiles,
    rank_top_n,
    with_running_totals,
)
from shelfspark.operators.scaling import is_finite_expr, unpivot_features_expr
from shelfspark.settings import DEFAULTS, Settings

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Relative tolerance for treating a value as equal to a bin edge or an outlier fence.
_TOLERANCE = 1e-12

# Tukey's fences: values more than 1.5 * IQR beyond the quartiles are outliers.
_FENCE_DISTANCE = f"{1.5 + _TOLERANCE}D * (q3 - q1)"
_IS_LOW_OUTLIER = f"value < q1 - {_FENCE_DISTANCE}"
_IS_HIGH_OUTLIER = f"value > q3 + {_FENCE_DISTANCE}"


def sort_by_revenue(products: DataFrame) -> DataFrame:
    """Sort products by descending revenue, breaking ties by product code."""
    return products.orderBy(F.desc("total_revenue"), "product_code")


def top_by_quantity(products: DataFrame, count: int = 15) -> DataFrame:
    """Return the top products by units sold, breaking ties by revenue and then product code."""
    order = [F.desc("total_quantity_sold"), F.desc("total_revenue"), "product_code"]
    return rank_top_n(products, order, count).select(
        "rank", "product_code", "product_name", "total_quantity_sold"
    )


def top_by_revenue(products: DataFrame, count: int = 15) -> DataFrame:
    """Return the top products by revenue, breaking ties by ascending product code."""
    return rank_top_n(
        products, [F.desc("total_revenue"), "product_code"], count
    ).select(
        "rank",
        "product_code",
        "product_name",
        "total_quantity_sold",
        "total_revenue",
        "transaction_count",
    )


def revenue_concentration(products: DataFrame) -> DataFrame:
    """Compute the Pareto curve: the cumulative share of products and revenue at each revenue rank."""
    amounts = products.select(
        "product_code",
        *named_exprs(scope="'all'", products="1L", revenue="total_revenue"),
    )
    order = [F.desc("revenue"), "product_code"]
    return with_running_totals(
        amounts, ["products", "revenue"], order, ["scope"]
    ).select(
        "product_code",
        *named_exprs(
            rank="running_products",
            total_revenue="revenue",
            cumulative_revenue="running_revenue",
            product_share="running_products / overall_products",
            revenue_share="try_divide(running_revenue, overall_revenue)",
        ),
    )


def log_histograms(
    products: DataFrame,
    features: Sequence[str] = ("total_quantity_sold", "total_revenue"),
    bins: int = 50,
) -> DataFrame:
    """Compute a histogram of each feature's positive values using log-spaced bins.

    Empty bins are included. A feature with a single distinct value gets a single bin.
    """
    values = products.unpivot([], list(features), "feature", "value").filter(
        "value > 0"
    )
    bounds = values.groupBy("feature").agg(
        *named_exprs(low="min(value)", high="max(value)")
    )
    normalized_log_expr = (
        f"(log1p((value - low) / low) + {_TOLERANCE}) / log1p((high - low) / low)"
    )
    binned = with_expr_columns(
        values.join(F.broadcast(bounds), "feature"),
        bin=f"if(low = high, 1, INT(least(floor({bins:d} * {normalized_log_expr}) + 1, {bins:d})))",
    )
    return (
        binned.groupBy("feature", "low", "high", "bin")
        .count()
        .groupBy("feature", "low", "high")
        .agg(*named_exprs(counts="map_from_entries(collect_list(struct(bin, count)))"))
        .selectExpr("*", f"explode(sequence(1, if(low = high, 1, {bins:d}))) AS bin")
        .select(
            "feature",
            "bin",
            *named_exprs(
                lower_edge=f"low * power(high / low, (bin - 1) / {bins:d})",
                upper_edge=f"low * power(high / low, bin / {bins:d})",
                n_products="zeroifnull(counts[bin])",
            ),
        )
    )


def _unpivot_features(scaled: DataFrame, settings: Settings) -> DataFrame:
    unpivot_expr = unpivot_features_expr(
        settings, value="get(point, {i})", raw_value="DOUBLE({name})"
    )
    return scaled.selectExpr("*", unpivot_expr)


def _compute_whiskers(
    values: DataFrame, quartiles: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute whiskers and outlier counts, given one row of ``quartiles`` per group."""
    return (
        values.join(F.broadcast(quartiles), keys)
        .groupBy(*keys, *_QUARTILES)
        .agg(
            *named_exprs(
                n="count(*)",
                whisker_low=f"least(q1, min(value) FILTER (WHERE NOT {_IS_LOW_OUTLIER}))",
                whisker_high=f"greatest(q3, max(value) FILTER (WHERE NOT {_IS_HIGH_OUTLIER}))",
                n_outliers=f"count_if({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER})",
            )
        )
        .select(*keys, "n", *_QUARTILES, "whisker_low", "whisker_high", "n_outliers")
    )


def compute_box_stats(scaled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each scaled feature."""
    values = _unpivot_features(scaled, settings)
    return _compute_whiskers(
        values, compute_exact_quantiles(values, ["feature"], _QUARTILES), ["feature"]
    ).drop("n")


def estimate_box_stats(
    scaled: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.0005
) -> DataFrame:
    """Compute box plot statistics per segment group using approximate quartiles.

    Whiskers and outlier counts are exact with respect to those quartiles.
    """
    keys = ["segment_group", "feature"]
    values = _unpivot_features(scaled, settings)
    probabilities = array_expr(map(str, _QUARTILES.values()))
    percentile_expr = (
        f"percentile_approx(value, {probabilities}, {int(1 / rank_error)})"
    )
    quartile_exprs = {
        name: f"{percentile_expr}[{index}]" for index, name in enumerate(_QUARTILES)
    }
    return _compute_whiskers(
        values, values.groupBy(*keys).agg(*named_exprs(**quartile_exprs)), keys
    )


def find_outliers(scaled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each product and feature whose z-score is outside the ``compute_box_stats`` fences."""
    values = _unpivot_features(scaled, settings)
    return (
        values.join(
            F.broadcast(compute_exact_quantiles(values, ["feature"], _QUARTILES)),
            "feature",
        )
        .filter(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}")
        .selectExpr(
            "product_code",
            "feature",
            "raw_value",
            "value AS z_score",
            f"if({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
        )
    )


def compute_correlations(
    products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of unscaled features in a single pass.

    Each pair uses only the products for which both values are finite. ``r`` is null if either
    feature is constant across those products.
    """
    features = settings.features
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    finite_values = products.selectExpr(
        *(
            f"if({is_finite_expr(name)}, DOUBLE({name}), NULL) AS f{i}"
            for i, name in enumerate(features)
        )
    )
    pairs_expr = array_expr(
        f"struct({a} AS a, {b} AS b, f{a} AS x, f{b} AS y)" for a, b in pairs
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations = (
        finite_values.selectExpr(f"inline({pairs_expr})")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            *named_exprs(
                n_products="count(*)",
                r=f"""CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
                           WHEN a = b THEN 1D
                           ELSE greatest(-1D, least(1D, {pearson})) END""",
            )
        )
    )
    n_features = len(features)
    names_expr = array_expr(f"'{name}'" for name in features)
    row = f"INT(id DIV {n_features})"
    column = f"INT(id % {n_features})"
    matrix_cells = products.sparkSession.range(0, n_features * n_features, 1, 1).select(
        *named_exprs(
            feature_a=f"{names_expr}[{row}]",
            feature_b=f"{names_expr}[{column}]",
            a=f"least({row}, {column})",
            b=f"greatest({row}, {column})",
        )
    )
    return matrix_cells.join(correlations, ["a", "b"], "left").selectExpr(
        "feature_a", "feature_b", "r", "zeroifnull(n_products) AS n_products"
    )
